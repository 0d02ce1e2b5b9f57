-- needs: silver_risk_rows
-- risk history: one row per key and version of its theft figures
WITH snap AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY chave_join, data_extracao ORDER BY indice_roubo_pct DESC NULLS LAST,
      veiculos_expostos DESC NULLS LAST, sinistros DESC NULLS LAST, marca ASC, modelo ASC) AS rn
    FROM silver_risk_rows WHERE extracao_informada
  ) WHERE rn = 1
), marked AS (
  SELECT *,
    lag(data_extracao) OVER w AS prev_t,
    indice_roubo_pct IS NOT DISTINCT FROM lag(indice_roubo_pct) OVER w
      AND veiculos_expostos IS NOT DISTINCT FROM lag(veiculos_expostos) OVER w
      AND sinistros IS NOT DISTINCT FROM lag(sinistros) OVER w AS same
  FROM snap WINDOW w AS (PARTITION BY chave_join ORDER BY data_extracao)
), versions AS (
  SELECT * FROM marked WHERE prev_t IS NULL OR NOT same
)
SELECT chave_join, data_extracao AS valid_from,
  lead(data_extracao) OVER (PARTITION BY chave_join ORDER BY data_extracao) AS valid_to,
  indice_roubo_pct, veiculos_expostos, sinistros,
  lead(data_extracao) OVER (PARTITION BY chave_join ORDER BY data_extracao) IS NULL AS is_current
FROM versions
