SELECT products_id, orders_id, date_date,
  CAST(revenue AS DECIMAL(38, 2)) AS revenue,
  quantity,
  CAST(purchase_price AS DECIMAL(38, 2)) AS purchase_price,
  CAST(round(quantity * purchase_price, 2) AS DECIMAL(38, 2)) AS purchase_cost,
  CAST(round(revenue - round(quantity * purchase_price, 2), 2) AS DECIMAL(38, 2)) AS margin
FROM {{staged_sales}} s LEFT JOIN {{staged_products}} p USING (products_id)
