SELECT orders_id, shipping_fee, shipping_fee_1, CAST(shipping_fee_1 - shipping_fee AS DECIMAL(19, 2)) AS diff
FROM shipments
WHERE shipping_fee IS NOT NULL AND shipping_fee_1 IS NOT NULL AND shipping_fee <> shipping_fee_1
