-- Daily mart; the average basket is computed on whole cents and rounded half away from zero.
SELECT date_date,
  count(*) AS nb_transactions,
  CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(round(sum(revenue), 2) AS DECIMAL(38, 2)) AS revenue,
  CAST(CASE WHEN count(revenue) > 0 THEN
    sign(CAST(sum(revenue) * 100 AS HUGEINT))
      * ((abs(CAST(sum(revenue) * 100 AS HUGEINT)) * 2 + count(revenue)) // (2 * count(revenue))) / 100
  END AS DECIMAL(38, 2)) AS average_basket,
  CAST(round(sum(margin), 2) AS DECIMAL(38, 2)) AS margin,
  CAST(round(sum(operational_margin), 2) AS DECIMAL(38, 2)) AS operational_margin,
  CAST(round(sum(purchase_cost), 2) AS DECIMAL(38, 2)) AS purchase_cost,
  CAST(round(sum(shipping_fee), 2) AS DECIMAL(38, 2)) AS shipping_fee,
  CAST(round(sum(log_cost), 2) AS DECIMAL(38, 2)) AS log_cost,
  CAST(round(sum(ship_cost), 2) AS DECIMAL(38, 2)) AS ship_cost
FROM {{order_operational_margins}}
GROUP BY date_date
