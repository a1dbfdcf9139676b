SELECT * FROM run_listings
