-- uses: sales
SELECT date_trunc('month', scraped_at)::DATE AS load_month, sell_month, city, count(*) AS added,
       (sum(count(*)) OVER so_far)::BIGINT AS sales,
       sum(sum(last_asking_price)) OVER so_far / sum(count(*)) OVER so_far AS mean_price,
       sum(sum(sell_duration_days)) OVER so_far / sum(count(*)) OVER so_far AS mean_days
FROM sales
GROUP BY load_month, sell_month, city
WINDOW so_far AS (PARTITION BY sell_month, city ORDER BY load_month)
