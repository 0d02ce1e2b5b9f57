-- needs: vehicle_360
WITH aged AS (
  SELECT marca, CAST(CASE WHEN ano_modelo = 32000 THEN 0 ELSE year(fipe_data_ref) - ano_modelo END AS DOUBLE) AS x, ln(valor_fipe) AS y
  FROM vehicle_360 WHERE ano_modelo IS NOT NULL AND valor_fipe > 0
    AND (CASE WHEN ano_modelo = 32000 THEN 0 ELSE year(fipe_data_ref) - ano_modelo END) >= 0
)
SELECT marca, CAST(count(*) AS BIGINT) AS n, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, regr_r2(y, x) AS r2,
  (1 - exp(regr_slope(y, x))) * 100 AS annual_loss_pct
FROM aged GROUP BY marca HAVING count(DISTINCT x) >= 3
