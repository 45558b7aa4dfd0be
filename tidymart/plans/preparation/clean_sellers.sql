SELECT * FROM kept_sellers
