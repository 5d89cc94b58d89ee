SELECT COUNT(*) AS n_rows, CAST(9 AS INTEGER) AS n_cols FROM product_listings
