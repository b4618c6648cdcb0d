-- The product catalog unchanged.
SELECT base_product, product_name, category, unit_price, in_profile, launched_on, discontinued FROM product_catalog
