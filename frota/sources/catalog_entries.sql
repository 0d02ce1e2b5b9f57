-- catalog entries: each list entry of the latest usable brand, model and year-fuel answer per request,
-- with its 1-based position in the answer's array
WITH r AS (
  SELECT *, json_valid(body) AS valid FROM price_api_responses
  WHERE status = 200 AND codigo_tipo_veiculo = 1 AND body IS NOT NULL
    AND NOT regexp_full_match(body, '[\s\p{Z}\x{0B}\x{85}]*')
    AND endpoint IN ('ConsultarMarcas', 'ConsultarModelos', 'ConsultarAnoModelo')
), ok AS (
  SELECT *,
    CASE endpoint WHEN 'ConsultarModelos' THEN json_extract(body, '$.Modelos') ELSE CAST(body AS JSON) END AS items
  FROM r
  WHERE valid AND NOT (json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'erro'))
    AND CASE endpoint
      WHEN 'ConsultarModelos' THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.Modelos') = 'ARRAY', false)
      ELSE json_type(body) = 'ARRAY' END
), shaped AS (
  SELECT * FROM ok
  WHERE len(list_filter(CAST(json_transform(items, '[{"Label":"VARCHAR","Value":"VARCHAR"}]') AS STRUCT("Label" VARCHAR, "Value" VARCHAR)[]),
          lambda x: x IS NULL OR x."Value" IS NULL OR (endpoint <> 'ConsultarAnoModelo' AND x."Label" IS NULL))) = 0
), keyed AS (
  SELECT *,
    CAST(codigo_tabela_referencia AS BIGINT) AS tabela,
    CAST(TRY_CAST(trim(CAST(codigo_marca AS VARCHAR)) AS BIGINT) AS VARCHAR) AS marca_code,
    CAST(TRY_CAST(trim(CAST(codigo_modelo AS VARCHAR)) AS BIGINT) AS VARCHAR) AS modelo_code,
    row_number() OVER (
      PARTITION BY endpoint, CAST(codigo_tabela_referencia AS BIGINT),
        CAST(TRY_CAST(trim(CAST(codigo_marca AS VARCHAR)) AS BIGINT) AS VARCHAR),
        CAST(TRY_CAST(trim(CAST(codigo_modelo AS VARCHAR)) AS BIGINT) AS VARCHAR),
        CAST(ano_modelo AS BIGINT), CAST(codigo_tipo_combustivel AS BIGINT)
      ORDER BY fetched_at DESC NULLS LAST, response_id DESC NULLS LAST) AS rn
  FROM shaped
), latest AS (
  SELECT *, CAST(json_transform(items, '[{"Label":"VARCHAR","Value":"VARCHAR"}]') AS STRUCT("Label" VARCHAR, "Value" VARCHAR)[]) AS lst
  FROM keyed WHERE rn = 1
)
SELECT endpoint, tabela, marca_code, modelo_code, unnest(lst) AS e, generate_subscripts(lst, 1) AS pos FROM latest
