WITH searches AS (
    SELECT 'default' AS search,
           ['tilburg', 'amsterdam', 'rotterdam', 'den-haag', 'utrecht', 'eindhoven', 'groningen'] AS slugs
    UNION ALL
    SELECT 'all', list(slug ORDER BY first_id)
    FROM (SELECT replace(lower(area), ' ', '-') AS slug, min(area_id) AS first_id FROM search_areas GROUP BY slug)
    HAVING count(*) > 0
)
SELECT search, page_number::INTEGER AS page_number, len(slugs)::INTEGER AS areas,
       'https://www.huizen.example/zoeken/koop?selected_area=["' || array_to_string(slugs, '","')
       || '"]&availability=["unavailable"]&search_result=' || page_number AS url
FROM (SELECT *, unnest(range(1, 167)) AS page_number FROM searches)
