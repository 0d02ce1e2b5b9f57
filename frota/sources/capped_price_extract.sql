-- needs: catalog_entries, price_answers
-- capped price records: only the first 90 brands, 20 models per brand and 1 year-fuel value per model
-- of each answer, counted in array order before malformed year values are skipped
WITH brands AS (
  SELECT tabela, CAST(TRY_CAST(trim(e."Value") AS BIGINT) AS VARCHAR) AS marca_code, e."Label" AS marca
  FROM catalog_entries WHERE endpoint = 'ConsultarMarcas' AND pos <= 90
), models AS (
  SELECT tabela, marca_code, CAST(TRY_CAST(trim(e."Value") AS BIGINT) AS VARCHAR) AS modelo_code, e."Label" AS modelo
  FROM catalog_entries WHERE endpoint = 'ConsultarModelos' AND pos <= 20
), years AS (
  SELECT tabela, marca_code, modelo_code,
    TRY_CAST(split_part(e."Value", '-', 1) AS BIGINT) AS ano_code, TRY_CAST(split_part(e."Value", '-', 2) AS BIGINT) AS fuel_code
  FROM catalog_entries WHERE endpoint = 'ConsultarAnoModelo' AND pos <= 1 AND regexp_full_match(e."Value", '[0-9]+-[0-9]+')
), leaves AS (
  SELECT DISTINCT b.tabela, b.marca_code, b.marca, m.modelo_code, m.modelo, y.ano_code, y.fuel_code
  FROM brands b
  JOIN models m ON m.tabela = b.tabela AND m.marca_code = b.marca_code
  JOIN years y ON y.tabela = b.tabela AND y.marca_code = b.marca_code AND y.modelo_code = m.modelo_code
  WHERE y.ano_code IS NOT NULL AND y.fuel_code IS NOT NULL
)
SELECT l.tabela AS codigo_tabela_referencia, l.marca_code AS codigo_marca, l.modelo_code AS codigo_modelo, l.marca, l.modelo,
  TRY_CAST(json_extract_string(p.body, '$.AnoModelo') AS BIGINT) AS ano,
  json_extract_string(p.body, '$.Combustivel') AS combustivel,
  json_extract_string(p.body, '$.Valor') AS valor,
  json_extract_string(p.body, '$.MesReferencia') AS data_consulta
FROM leaves l
JOIN price_answers p ON p.tabela = l.tabela AND p.marca_code = l.marca_code
  AND p.modelo_code = l.modelo_code AND p.ano_code = l.ano_code AND p.fuel_code = l.fuel_code
