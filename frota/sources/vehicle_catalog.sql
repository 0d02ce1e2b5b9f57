-- needs: catalog_entries
-- vehicle catalog: one row per reference table, brand, model and year-fuel offered by the price service
WITH brands AS (
  SELECT tabela, CAST(TRY_CAST(trim(e."Value") AS BIGINT) AS VARCHAR) AS marca_code, e."Label" AS marca
  FROM catalog_entries WHERE endpoint = 'ConsultarMarcas'
), models AS (
  SELECT tabela, marca_code, CAST(TRY_CAST(trim(e."Value") AS BIGINT) AS VARCHAR) AS modelo_code, e."Label" AS modelo
  FROM catalog_entries WHERE endpoint = 'ConsultarModelos'
), years AS (
  SELECT tabela, marca_code, modelo_code,
    TRY_CAST(split_part(e."Value", '-', 1) AS BIGINT) AS ano_code, TRY_CAST(split_part(e."Value", '-', 2) AS BIGINT) AS fuel_code
  FROM catalog_entries WHERE endpoint = 'ConsultarAnoModelo' AND regexp_full_match(e."Value", '[0-9]+-[0-9]+')
)
SELECT DISTINCT b.tabela AS codigo_tabela_referencia, b.marca_code AS codigo_marca, b.marca,
  m.modelo_code AS codigo_modelo, m.modelo, y.ano_code AS ano_modelo, CAST(y.fuel_code AS INTEGER) AS codigo_tipo_combustivel
FROM brands b
JOIN models m ON m.tabela = b.tabela AND m.marca_code = b.marca_code
JOIN years y ON y.tabela = b.tabela AND y.marca_code = b.marca_code AND y.modelo_code = m.modelo_code
WHERE y.ano_code IS NOT NULL AND y.fuel_code IS NOT NULL
