-- The listings that have a price per square metre, with their kind of home.
SELECT *, last_asking_price / surface_area AS unit_price,
       regexp_replace(regexp_extract(listing_type, '^[^(,]*'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS kind
FROM listings
WHERE last_asking_price > 0 AND surface_area > 0
