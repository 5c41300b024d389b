-- The listings with their address regardless of case and spacing; null if postcode or title is blank.
SELECT *, nullif(regexp_replace(lower(postcode), '[\s\v\x85\pZ]', '', 'g'), '')
          || ' ' || nullif(regexp_replace(lower(title), '[\s\v\x85\pZ]', '', 'g'), '') AS address
FROM listings
