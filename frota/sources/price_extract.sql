-- needs: vehicle_catalog, price_answers
-- price records: each catalog leaf with the latest usable price answer to its request
SELECT c.codigo_tabela_referencia, c.codigo_marca, c.codigo_modelo, c.marca, c.modelo,
  TRY_CAST(json_extract_string(p.body, '$.AnoModelo') AS BIGINT) AS ano,
  json_extract_string(p.body, '$.Combustivel') AS combustivel,
  json_extract_string(p.body, '$.Valor') AS valor,
  json_extract_string(p.body, '$.MesReferencia') AS data_consulta
FROM vehicle_catalog c
JOIN price_answers p ON p.tabela = c.codigo_tabela_referencia AND p.marca_code = c.codigo_marca
  AND p.modelo_code = c.codigo_modelo AND p.ano_code = c.ano_modelo AND p.fuel_code = c.codigo_tipo_combustivel
