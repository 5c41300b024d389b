-- uses: energy_classes
SELECT listing_id, finding
FROM (
    SELECT listing_id,
           COLUMNS(* EXCLUDE (listing_id, bedrooms, building_year, scraped_at)) IS NULL AS 'null_\0',
           sell_duration_days != sell_date - offer_since AS duration_mismatch,
           sell_date < offer_since AS sold_before_offer,
           url IS NOT NULL AND string_split(url, '/')[-2] IS DISTINCT FROM listing_id AS id_not_in_url,
           lower(energy_label) NOT IN (SELECT label FROM energy_classes) AS unknown_energy_label
    FROM listings
) UNPIVOT (broken FOR finding IN (COLUMNS(* EXCLUDE (listing_id))))
WHERE broken
