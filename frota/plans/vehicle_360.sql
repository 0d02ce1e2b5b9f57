-- needs: silver_prices, silver_risk, quote_stats
WITH base AS (
  SELECT
    regexp_replace(lower(translate(marca || ' ' || modelo,
      'áàâãäéèêëíìîïóòôõöúùûüçÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ', 'aaaaaeeeeiiiiooooouuuucAAAAAEEEEIIIIOOOOOUUUUC')), '[^a-z0-9]+', '_', 'g') AS chave_join,
    data_referencia AS fipe_data_ref, marca, modelo, ano_modelo, tipo_combustivel AS combustivel, valor_float AS valor_fipe
  FROM silver_prices
  WHERE data_referencia = (SELECT max(data_referencia) FROM silver_prices) AND valor_float IS NOT NULL
)
SELECT b.chave_join, b.fipe_data_ref, b.marca, b.modelo, b.ano_modelo, b.combustivel, b.valor_fipe,
  r.indice_roubo_pct, r.sinistro_rate_pct, r.veiculos_expostos, r.sinistros, r.data_extracao AS susep_data_extracao,
  q.qtd_seguradoras, q.premio_mensal_medio, q.premio_mensal_dp, q.franquia_media, q.seg_ult_extracao,
  CASE WHEN b.valor_fipe = 0 THEN NULL ELSE q.premio_mensal_medio * 12 / b.valor_fipe * 100 END AS premio_anual_vs_valor_pct,
  CASE WHEN coalesce(r.indice_roubo_pct, r.sinistro_rate_pct) IS NULL THEN 'desconhecido'
       WHEN coalesce(r.indice_roubo_pct, r.sinistro_rate_pct) < 1 THEN 'muito baixo'
       WHEN coalesce(r.indice_roubo_pct, r.sinistro_rate_pct) < 2 THEN 'baixo'
       WHEN coalesce(r.indice_roubo_pct, r.sinistro_rate_pct) < 4 THEN 'médio'
       WHEN coalesce(r.indice_roubo_pct, r.sinistro_rate_pct) < 8 THEN 'alto'
       ELSE 'muito alto' END AS risco_bucket
FROM base b
LEFT JOIN silver_risk r ON r.chave_join = b.chave_join
LEFT JOIN quote_stats q ON q.chave_join = b.chave_join
