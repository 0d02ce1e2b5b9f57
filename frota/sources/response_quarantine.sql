-- response quarantine: every unusable price-service response with the first reason that applies
WITH r AS (
  SELECT *,
    CASE WHEN status IS NULL OR status <> 200 THEN 'status'
         WHEN body IS NULL OR regexp_full_match(body, '[\s\p{Z}\x{0B}\x{85}]*') THEN 'blank'
         WHEN NOT json_valid(body) THEN 'bad_json' END AS early,
    CASE WHEN json_valid(body) THEN body END AS j
  FROM price_api_responses
), parsed AS (
  SELECT *,
    json_type(j) = 'OBJECT' AND list_contains(json_keys(j), 'erro') AS erro,
    CASE endpoint
      WHEN 'ConsultarTabelaDeReferencia' THEN json_type(j) = 'ARRAY'
        AND len(list_filter(CAST(json_transform(j, '[{"Codigo":"VARCHAR"}]') AS STRUCT("Codigo" VARCHAR)[]),
                lambda x: x IS NULL OR x."Codigo" IS NULL)) = 0
      WHEN 'ConsultarMarcas' THEN json_type(j) = 'ARRAY'
        AND len(list_filter(CAST(json_transform(j, '[{"Label":"VARCHAR","Value":"VARCHAR"}]') AS STRUCT("Label" VARCHAR, "Value" VARCHAR)[]),
                lambda x: x IS NULL OR x."Label" IS NULL OR x."Value" IS NULL)) = 0
      WHEN 'ConsultarModelos' THEN json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.Modelos') = 'ARRAY', false)
        AND len(list_filter(CAST(json_transform(json_extract(j, '$.Modelos'), '[{"Label":"VARCHAR","Value":"VARCHAR"}]') AS STRUCT("Label" VARCHAR, "Value" VARCHAR)[]),
                lambda x: x IS NULL OR x."Label" IS NULL OR x."Value" IS NULL)) = 0
      WHEN 'ConsultarAnoModelo' THEN json_type(j) = 'ARRAY'
        AND len(list_filter(CAST(json_transform(j, '[{"Label":"VARCHAR","Value":"VARCHAR"}]') AS STRUCT("Label" VARCHAR, "Value" VARCHAR)[]),
                lambda x: x IS NULL OR x."Value" IS NULL)) = 0
      WHEN 'ConsultarValorComTodosParametros' THEN json_type(j) = 'OBJECT' AND json_extract_string(j, '$.Valor') IS NOT NULL
      ELSE false END AS shape_ok
  FROM r WHERE early IS NULL
)
SELECT response_id, endpoint, status, early AS reason FROM r WHERE early IS NOT NULL
UNION ALL
SELECT response_id, endpoint, status, CASE WHEN erro THEN 'error_object' ELSE 'bad_json' END
FROM parsed WHERE erro OR NOT coalesce(shape_ok, false)
