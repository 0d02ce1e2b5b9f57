-- needs: silver_prices
SELECT marca, modelo, modelo_slug, ano_modelo, tipo_combustivel, valor_float, mes_extenso, ano_referencia, mes_referencia,
       data_referencia, origem_arquivo, data_ingestao
FROM (
  SELECT *, row_number() OVER (PARTITION BY marca, modelo, ano_modelo, tipo_combustivel, data_referencia
    ORDER BY data_ingestao DESC NULLS LAST, origem_arquivo DESC NULLS LAST, valor_float DESC NULLS LAST,
             mes_extenso ASC NULLS LAST, modelo_slug ASC NULLS LAST) AS rn
  FROM silver_prices
) WHERE rn = 1
