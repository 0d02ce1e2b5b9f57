-- raw brand spellings per source with normalised and canonical brand
WITH s AS (
  SELECT 'fipe' AS source, marca AS marca_raw, count(*) AS rows FROM raw_fipe GROUP BY marca
  UNION ALL SELECT 'susep', marca, count(*) FROM raw_susep GROUP BY marca
  UNION ALL SELECT 'seguros', marca, count(*) FROM raw_seguros GROUP BY marca
), n AS (
  SELECT *, trim(regexp_replace(regexp_replace(upper(strip_accents(coalesce(marca_raw, ''))), '[^A-Z0-9 ]', ' ', 'g'), ' +', ' ', 'g')) AS marca_norm
  FROM s
)
SELECT source, marca_raw, marca_norm,
  CASE marca_norm WHEN 'VW' THEN 'VOLKSWAGEN' WHEN 'VOLKS' THEN 'VOLKSWAGEN' WHEN 'GM' THEN 'CHEVROLET'
    WHEN 'CHEV' THEN 'CHEVROLET' WHEN 'MB' THEN 'MERCEDES-BENZ' WHEN 'MERCEDES' THEN 'MERCEDES-BENZ'
    WHEN 'MERCEDES BENZ' THEN 'MERCEDES-BENZ' ELSE marca_norm END AS marca_canonica,
  CAST(rows AS BIGINT) AS rows
FROM n
