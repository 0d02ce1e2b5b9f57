-- needs: silver_risk, quote_stats
WITH h AS (
  SELECT holder_id,
    CASE WHEN cpf IS NULL THEN NULL
         WHEN length(regexp_replace(cpf, '[^0-9]', '', 'g')) = 11 THEN '***.***.***-' || right(regexp_replace(cpf, '[^0-9]', '', 'g'), 2)
         ELSE '***' END AS cpf_mascarado,
    CASE WHEN placa IS NULL THEN NULL ELSE left(regexp_replace(upper(placa), '[- ]', '', 'g'), 3) || '****' END AS placa_mascarada,
    regexp_replace(lower(translate(marca || ' ' || modelo,
           'áàâãäéèêëíìîïóòôõöúùûüçÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ', 'aaaaaeeeeiiiiooooouuuucAAAAAEEEEIIIIOOOOOUUUUC')), '[^a-z0-9]+', '_', 'g') AS chave_join
  FROM policyholders
)
SELECT h.holder_id, h.cpf_mascarado, h.placa_mascarada, h.chave_join, r.indice_roubo_pct, r.sinistro_rate_pct,
  q.premio_mensal_medio, q.qtd_seguradoras,
  CASE WHEN coalesce(r.indice_roubo_pct, r.sinistro_rate_pct) IS NULL THEN 'desconhecido'
       WHEN coalesce(r.indice_roubo_pct, r.sinistro_rate_pct) < 1 THEN 'muito baixo'
       WHEN coalesce(r.indice_roubo_pct, r.sinistro_rate_pct) < 2 THEN 'baixo'
       WHEN coalesce(r.indice_roubo_pct, r.sinistro_rate_pct) < 4 THEN 'médio'
       WHEN coalesce(r.indice_roubo_pct, r.sinistro_rate_pct) < 8 THEN 'alto'
       ELSE 'muito alto' END AS risco_bucket
FROM h LEFT JOIN silver_risk r ON r.chave_join = h.chave_join LEFT JOIN quote_stats q ON q.chave_join = h.chave_join
