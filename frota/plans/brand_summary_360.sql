-- needs: vehicle_360
WITH b AS (SELECT marca, risco_bucket, CAST(count(*) AS BIGINT) AS c FROM vehicle_360 GROUP BY ALL),
m AS (SELECT marca, map_from_entries(list(struct_pack(k := risco_bucket, v := c))) AS buckets FROM b GROUP BY marca)
SELECT s.marca, s.rows, s.keys, s.valor_medio, s.indice_medio, s.premio_pct_medio, m.buckets
FROM (
  SELECT marca, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT chave_join) AS BIGINT) AS keys,
    avg(valor_fipe) AS valor_medio, avg(indice_roubo_pct) AS indice_medio, avg(premio_anual_vs_valor_pct) AS premio_pct_medio
  FROM vehicle_360 GROUP BY marca
) s JOIN m ON s.marca IS NOT DISTINCT FROM m.marca
