SELECT orders_id, pdt_id, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM order_lines GROUP BY orders_id, pdt_id HAVING count(*) > 1
