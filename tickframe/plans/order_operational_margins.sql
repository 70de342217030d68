SELECT o.orders_id, o.date_date,
  CAST(round(o.margin + s.shipping_fee - s.log_cost - s.ship_cost, 2) AS DECIMAL(38, 2)) AS operational_margin,
  o.quantity, o.revenue, o.purchase_cost, o.margin,
  CAST(s.shipping_fee AS DECIMAL(38, 2)) AS shipping_fee,
  CAST(s.log_cost AS DECIMAL(38, 2)) AS log_cost,
  CAST(s.ship_cost AS DECIMAL(38, 2)) AS ship_cost
FROM {{order_margins}} o LEFT JOIN {{staged_shipments}} s USING (orders_id)
