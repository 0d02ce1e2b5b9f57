-- silver risk rows cleaned and keyed, before the newest-row choice
WITH src AS (
  SELECT *,
    regexp_replace(regexp_replace(nome_completo, '[\s\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS nome_sq
  FROM raw_susep
  WHERE nome_completo IS NULL OR NOT starts_with(upper(nome_completo), 'FABRICANTE')
), parts AS (
  SELECT
    upper(regexp_replace(regexp_replace(coalesce(marca, split_part(nome_sq, ' ', 1)), '[\s\p{Z}]+', ' ', 'g'), '^ | $', '', 'g')) AS marca,
    regexp_replace(regexp_replace(coalesce(modelo_susep,
        CASE WHEN strpos(nome_sq, ' ') > 0 THEN substr(nome_sq, strpos(nome_sq, ' ') + 1) ELSE '' END),
      '[\s\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS modelo,
    TRY_CAST(nullif(regexp_replace(replace(replace(indice_roubo_percentual, '.', ''), ',', '.'), '[^0-9.\-]', '', 'g'), '') AS DOUBLE) AS indice_roubo_pct,
    TRY_CAST(nullif(regexp_replace(replace(replace(veiculos_expostos, '.', ''), ',', '.'), '[^0-9.\-]', '', 'g'), '') AS DOUBLE) AS veiculos_expostos,
    TRY_CAST(nullif(regexp_replace(replace(replace(numero_sinistros, '.', ''), ',', '.'), '[^0-9.\-]', '', 'g'), '') AS DOUBLE) AS sinistros,
    coalesce(data_extracao, (SELECT max(data_ingestao) FROM raw_susep)) AS data_extracao,
    data_extracao IS NOT NULL AS extracao_informada
  FROM src
)
SELECT
  marca, modelo,
  regexp_replace(lower(translate(marca || ' ' || modelo,
    'áàâãäéèêëíìîïóòôõöúùûüçÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ', 'aaaaaeeeeiiiiooooouuuucAAAAAEEEEIIIIOOOOOUUUUC')), '[^a-z0-9]+', '_', 'g') AS chave_join,
  indice_roubo_pct, veiculos_expostos, sinistros,
  CASE WHEN veiculos_expostos IS NULL OR veiculos_expostos = 0 THEN NULL ELSE sinistros / veiculos_expostos * 100 END AS sinistro_rate_pct,
  data_extracao, extracao_informada
FROM parts
WHERE coalesce(marca, '') <> '' AND coalesce(modelo, '') <> ''
