-- Every record typed as a listing, with the reason and field of its first failure.
-- uses: record_messages
WITH split AS (
    SELECT *,
           regexp_extract_all(members['Postcode'], '[^\s\v\x85\pZ]+') AS place,
           nullif(regexp_extract(members['Aantal kamers'], '(\d+)[\s\v\x85\pZ]+kamer', 1), '') AS room_digits,
           nullif(regexp_extract(members['Aantal kamers'], '\((\d+)[\s\v\x85\pZ]+slaapkamers?\)', 1), '') AS bed_digits,
           TRY_CAST(regexp_extract(members['Bouwjaar'], '^[\s\v\x85\pZ]*\+?(\d+)[\s\v\x85\pZ]*$', 1) AS INTEGER)
               AS built,
           [
               CASE WHEN len(words) = 3 AND regexp_full_match(words[1] || ' ' || words[3], '\+?\d+ \+?0*[1-9]\d{0,3}')
               THEN TRY(make_date(words[3]::INTEGER, list_position([
                   'januari', 'februari', 'maart', 'april', 'mei', 'juni',
                   'juli', 'augustus', 'september', 'oktober', 'november', 'december'
               ], words[2]), words[1]::INTEGER)) END
               FOR words IN [
                   regexp_extract_all(lower(text), '[^\s\v\x85\pZ]+')
                   FOR text IN [members['Verkoopdatum'], members['Aangeboden sinds']]
               ]
           ] AS dates
    FROM record_messages
), typed AS (
    SELECT *,
           members['Titel'] AS title,
           TRY_CAST(regexp_replace(members['Gebruiksoppervlakten'], '[^0-9]', '', 'g') AS INTEGER) AS surface_area,
           TRY_CAST(bed_digits AS INTEGER) AS bedrooms,
           TRY_CAST(room_digits AS INTEGER) AS total_rooms,
           members[if(map_contains(members, 'Soort woonhuis'), 'Soort woonhuis', 'Soort appartement')] AS listing_type,
           dates[1] AS sell_date,
           dates[2] AS offer_since,
           (dates[1] - dates[2])::INTEGER AS sell_duration_days,
           place[3] AS city,
           place[1] || ' ' || place[2] AS postcode,
           members['Buurt'] AS neighborhood,
           members['Energielabel'] AS energy_label,
           CASE WHEN built BETWEEN 1 AND 9999 THEN make_date(built, 1, 1) END AS building_year,
           [
               entry FOR entry IN map_entries(members) IF entry.key NOT IN (
                   'listing_id', 'url', 'scraped_at', 'Titel', 'Postcode', 'Buurt', 'Laatste vraagprijs',
                   'Gebruiksoppervlakten', 'Aantal kamers', 'Soort appartement', 'Soort woonhuis', 'Verkoopdatum',
                   'Aangeboden sinds', 'Energielabel', 'Bouwjaar', 'Looptijd', 'postcode', 'city'
               )
           ] AS leftovers
    FROM split
), failures AS (
    SELECT *,
           [
               name FOR name IN ['listing_id', 'url', 'scraped_at', 'Postcode'] IF members[name] IS NULL
           ][1] AS missing,
           CASE
               WHEN map_contains(members, 'Aantal kamers') AND members['Aantal kamers'] IS NULL
                 OR room_digits IS NOT NULL AND total_rooms IS NULL
                 OR bed_digits IS NOT NULL AND bedrooms IS NULL THEN 'Aantal kamers'
               WHEN city IS NULL THEN 'Postcode'
               WHEN map_contains(members, 'Laatste vraagprijs') AND last_asking_price IS NULL THEN 'Laatste vraagprijs'
               WHEN map_contains(members, 'Gebruiksoppervlakten') AND surface_area IS NULL THEN 'Gebruiksoppervlakten'
               WHEN map_contains(members, 'Verkoopdatum') AND sell_date IS NULL THEN 'Verkoopdatum'
               WHEN map_contains(members, 'Aangeboden sinds') AND offer_since IS NULL THEN 'Aangeboden sinds'
               WHEN map_contains(members, 'Bouwjaar') AND members['Bouwjaar'] IS NULL THEN 'Bouwjaar'
               WHEN scraped_at IS NULL THEN 'scraped_at'
           END AS unreadable,
           CASE
               WHEN title IS NULL THEN 'title'
               WHEN last_asking_price IS NULL THEN 'last_asking_price'
               WHEN surface_area IS NULL THEN 'surface_area'
               WHEN total_rooms IS NULL THEN 'total_rooms'
               WHEN listing_type IS NULL THEN 'listing_type'
               WHEN sell_date IS NULL THEN 'sell_date'
               WHEN offer_since IS NULL THEN 'offer_since'
               WHEN neighborhood IS NULL THEN 'neighborhood'
               WHEN energy_label IS NULL THEN 'energy_label'
           END AS unfilled
    FROM typed
)
SELECT *, to_json(map_from_entries(leftovers))::VARCHAR AS misc_data,
       CASE WHEN members IS NULL THEN 'transform_error'
            WHEN missing IS NOT NULL THEN 'missing_input'
            WHEN unreadable IS NOT NULL THEN 'transform_error'
            WHEN unfilled IS NOT NULL THEN 'invalid_output' END AS reason,
       if(members IS NULL, 'payload', coalesce(missing, unreadable, unfilled)) AS field
FROM failures
