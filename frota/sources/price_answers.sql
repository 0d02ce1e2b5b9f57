-- price answers: the latest usable price answer to each request, with its codes as text of their integer value
SELECT * FROM (
  SELECT *,
    row_number() OVER (
      PARTITION BY CAST(codigo_tabela_referencia AS BIGINT),
        CAST(TRY_CAST(trim(CAST(codigo_marca AS VARCHAR)) AS BIGINT) AS VARCHAR),
        CAST(TRY_CAST(trim(CAST(codigo_modelo AS VARCHAR)) AS BIGINT) AS VARCHAR),
        CAST(ano_modelo AS BIGINT), CAST(codigo_tipo_combustivel AS BIGINT)
      ORDER BY fetched_at DESC NULLS LAST, response_id DESC NULLS LAST) AS rn,
    CAST(codigo_tabela_referencia AS BIGINT) AS tabela,
    CAST(TRY_CAST(trim(CAST(codigo_marca AS VARCHAR)) AS BIGINT) AS VARCHAR) AS marca_code,
    CAST(TRY_CAST(trim(CAST(codigo_modelo AS VARCHAR)) AS BIGINT) AS VARCHAR) AS modelo_code,
    CAST(ano_modelo AS BIGINT) AS ano_code, CAST(codigo_tipo_combustivel AS BIGINT) AS fuel_code
  FROM price_api_responses
  WHERE endpoint = 'ConsultarValorComTodosParametros' AND status = 200 AND codigo_tipo_veiculo = 1
    AND body IS NOT NULL AND NOT regexp_full_match(body, '[\s\p{Z}\x{0B}\x{85}]*')
    AND json_valid(body) AND json_type(body) = 'OBJECT' AND NOT list_contains(json_keys(body), 'erro')
    AND json_extract_string(body, '$.Valor') IS NOT NULL
) WHERE rn = 1
