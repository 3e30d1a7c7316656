SELECT * EXCLUDE (min_units) FROM product_ranks_by_threshold WHERE min_units = 20
