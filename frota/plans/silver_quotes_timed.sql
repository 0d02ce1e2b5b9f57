-- silver quotes with the quote time kept
SELECT
  marca,
  regexp_replace(lower(translate(marca || ' ' || modelo,
    'áàâãäéèêëíìîïóòôõöúùûüçÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ', 'aaaaaeeeeiiiiooooouuuucAAAAAEEEEIIIIOOOOOUUUUC')), '[^a-z0-9]+', '_', 'g') AS chave_join,
  nullif(regexp_replace(regexp_replace(seguradora, '[\s\p{Z}]+', ' ', 'g'), '^ | $', '', 'g'), '') AS seguradora_padrao,
  CASE WHEN regexp_matches(regexp_replace(valor_seguro, '[^0-9,]', '', 'g'), '[0-9]')
       THEN TRY_CAST(replace(regexp_replace(valor_seguro, '[^0-9,]', '', 'g'), ',', '.') AS DOUBLE) END AS valor_seguro,
  CASE WHEN regexp_matches(regexp_replace(franquia, '[^0-9,]', '', 'g'), '[0-9]')
       THEN TRY_CAST(replace(regexp_replace(franquia, '[^0-9,]', '', 'g'), ',', '.') AS DOUBLE) END AS franquia_valor,
  data_ingestao, data_cotacao
FROM raw_seguros
