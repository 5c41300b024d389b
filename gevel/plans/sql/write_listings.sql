-- uses: inserted_listings
SELECT * FROM listings
UNION ALL BY NAME
SELECT * EXCLUDE (seq) FROM inserted_listings
