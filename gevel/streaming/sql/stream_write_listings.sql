-- uses: write_listings
SELECT * FROM write_listings
