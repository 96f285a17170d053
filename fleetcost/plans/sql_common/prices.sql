SELECT * FROM (
  SELECT DISTINCT regexp_replace(sku, '^\s+|\s+$', '', 'g') AS sku, hourly_price, version, series, v_cpu, ram_gb,
         temporary_storage_gb, hourly_price_reserved_1_year, hourly_price_reserved_3_year, hourly_price_spot, os, region
  FROM sku_prices) d
WHERE sku IN (
  SELECT sku FROM (
    SELECT DISTINCT regexp_replace(sku, '^\s+|\s+$', '', 'g') AS sku, hourly_price, version, series, v_cpu, ram_gb,
           temporary_storage_gb, hourly_price_reserved_1_year, hourly_price_reserved_3_year, hourly_price_spot, os, region
    FROM sku_prices) GROUP BY sku HAVING count(*) = 1)
