-- with: priced
SELECT node_type_id,
       sum(max_workers * CAST(hourly_price AS DOUBLE) * mins / 60) AS on_demand_cost,
       sum(max_workers * CAST(hourly_price_reserved_1_year AS DOUBLE) * mins / 60) AS reserved_1_year_cost,
       sum(max_workers * CAST(hourly_price_reserved_3_year AS DOUBLE) * mins / 60) AS reserved_3_year_cost,
       sum(max_workers * CAST(hourly_price_spot AS DOUBLE) * mins / 60) AS spot_cost
FROM priced GROUP BY 1
