-- needs: silver_prices
WITH v AS (
  SELECT marca, data_referencia, valor_float,
    row_number() OVER (PARTITION BY marca, data_referencia ORDER BY valor_float) AS pos,
    count(*) OVER (PARTITION BY marca, data_referencia) AS n
  FROM silver_prices WHERE valor_float IS NOT NULL AND data_referencia IS NOT NULL
)
SELECT marca, data_referencia, CAST(max(n) AS BIGINT) AS n,
  max(valor_float) FILTER (WHERE pos = greatest(ceil(0.25 * n), 1)) AS p25,
  max(valor_float) FILTER (WHERE pos = greatest(ceil(0.5 * n), 1)) AS p50,
  max(valor_float) FILTER (WHERE pos = greatest(ceil(0.75 * n), 1)) AS p75
FROM v GROUP BY marca, data_referencia
