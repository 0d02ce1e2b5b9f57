-- needs: silver_quotes
SELECT chave_join,
  CAST(count(DISTINCT lower(seguradora_padrao)) AS BIGINT) AS qtd_seguradoras,
  avg(valor_seguro) AS premio_mensal_medio,
  stddev_samp(valor_seguro) AS premio_mensal_dp,
  avg(franquia_valor) AS franquia_media,
  max(data_ingestao) AS seg_ult_extracao
FROM silver_quotes
WHERE chave_join IS NOT NULL
GROUP BY chave_join
