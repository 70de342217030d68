SELECT products_id, CAST(round(TRY_CAST(trim(purchSE_PRICE) AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) AS purchase_price
FROM product_costs
