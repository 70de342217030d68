SELECT orders_id, min(date_date) AS date_date,
  CAST(round(sum(revenue), 2) AS DECIMAL(38, 2)) AS revenue,
  CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(round(sum(purchase_cost), 2) AS DECIMAL(38, 2)) AS purchase_cost,
  CAST(round(sum(margin), 2) AS DECIMAL(38, 2)) AS margin
FROM {{sales_line_margins}}
GROUP BY orders_id
