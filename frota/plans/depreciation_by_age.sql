-- needs: vehicle_360
WITH aged AS (
  SELECT marca, CAST(CASE WHEN ano_modelo = 32000 THEN 0 ELSE year(fipe_data_ref) - ano_modelo END AS INTEGER) AS age, valor_fipe
  FROM vehicle_360 WHERE ano_modelo IS NOT NULL
), agg AS (
  SELECT marca, age, CAST(count(*) AS BIGINT) AS n, avg(valor_fipe) AS preco_medio FROM aged WHERE age >= 0 GROUP BY ALL
)
SELECT marca, age, n, preco_medio,
  preco_medio / max(CASE WHEN age = 0 THEN preco_medio END) OVER (PARTITION BY marca) AS ratio_to_age0
FROM agg
