SELECT orders_id, shipping_fee, shipping_fee_1, logCost AS log_cost,
  CAST(round(TRY_CAST(trim(ship_cost) AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) AS ship_cost
FROM shipments
