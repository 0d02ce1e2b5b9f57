-- reference code of each usable reference-list response
SELECT response_id, fetched_at, TRY_CAST(json_extract_string(body, '$[0].Codigo') AS BIGINT) AS codigo,
  json_extract_string(body, '$[0].Mes') AS mes
FROM price_api_responses
WHERE endpoint = 'ConsultarTabelaDeReferencia' AND status = 200 AND codigo_tipo_veiculo = 1 AND json_valid(body)
  AND json_type(body) = 'ARRAY' AND NOT regexp_matches(body, '^[\s\p{Z}]*$')
  AND len(list_filter(CAST(json_extract(body, '$[*].Codigo') AS VARCHAR[]), lambda x: x IS NULL)) = 0
  AND json_array_length(body) = len(CAST(json_extract(body, '$[*].Codigo') AS VARCHAR[]))
