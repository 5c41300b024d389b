WITH planned AS (
    SELECT area, page_number::INTEGER AS page_number,
           'https://www.huizen.example/zoeken/koop/?selected_area=["' || area
           || '"]&availability=["unavailable"]&search_result=' || page_number AS url
    FROM (
        SELECT DISTINCT replace(lower(area), ' ', '-') AS area, unnest(range(1, 167)) AS page_number FROM search_areas
    )
)
SELECT *, (SELECT max(fetched_at) FROM search_pages WHERE search_pages.url = planned.url) AS last_fetched_at
FROM planned
