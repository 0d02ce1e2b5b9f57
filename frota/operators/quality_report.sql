-- quality report: per bronze table and column, rows, NULLs, blanks, distinct values and
-- the table's exact duplicate rows (blank: empty or only Unicode white space)
WITH dups AS (
  SELECT 'raw_fipe' AS table_name, (SELECT count(*) FROM raw_fipe) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_fipe)) AS duplicate_rows
  UNION ALL
  SELECT 'raw_susep' AS table_name, (SELECT count(*) FROM raw_susep) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_susep)) AS duplicate_rows
  UNION ALL
  SELECT 'raw_seguros' AS table_name, (SELECT count(*) FROM raw_seguros) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_seguros)) AS duplicate_rows
), cols AS (
  SELECT 'raw_fipe' AS table_name, 'marca' AS column_name, count(*) AS rows, count(*) - count(marca) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(marca, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT marca) AS distinct_count FROM raw_fipe
  UNION ALL
  SELECT 'raw_fipe' AS table_name, 'modelo' AS column_name, count(*) AS rows, count(*) - count(modelo) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(modelo, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT modelo) AS distinct_count FROM raw_fipe
  UNION ALL
  SELECT 'raw_fipe' AS table_name, 'ano' AS column_name, count(*) AS rows, count(*) - count(ano) AS null_count,
    0 AS blank_count, count(DISTINCT ano) AS distinct_count FROM raw_fipe
  UNION ALL
  SELECT 'raw_fipe' AS table_name, 'combustivel' AS column_name, count(*) AS rows, count(*) - count(combustivel) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(combustivel, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT combustivel) AS distinct_count FROM raw_fipe
  UNION ALL
  SELECT 'raw_fipe' AS table_name, 'valor' AS column_name, count(*) AS rows, count(*) - count(valor) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(valor, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT valor) AS distinct_count FROM raw_fipe
  UNION ALL
  SELECT 'raw_fipe' AS table_name, 'data_consulta' AS column_name, count(*) AS rows, count(*) - count(data_consulta) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(data_consulta, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT data_consulta) AS distinct_count FROM raw_fipe
  UNION ALL
  SELECT 'raw_fipe' AS table_name, 'origem_arquivo' AS column_name, count(*) AS rows, count(*) - count(origem_arquivo) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(origem_arquivo, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT origem_arquivo) AS distinct_count FROM raw_fipe
  UNION ALL
  SELECT 'raw_fipe' AS table_name, 'data_ingestao' AS column_name, count(*) AS rows, count(*) - count(data_ingestao) AS null_count,
    0 AS blank_count, count(DISTINCT data_ingestao) AS distinct_count FROM raw_fipe
  UNION ALL
  SELECT 'raw_susep' AS table_name, 'marca' AS column_name, count(*) AS rows, count(*) - count(marca) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(marca, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT marca) AS distinct_count FROM raw_susep
  UNION ALL
  SELECT 'raw_susep' AS table_name, 'modelo_susep' AS column_name, count(*) AS rows, count(*) - count(modelo_susep) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(modelo_susep, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT modelo_susep) AS distinct_count FROM raw_susep
  UNION ALL
  SELECT 'raw_susep' AS table_name, 'nome_completo' AS column_name, count(*) AS rows, count(*) - count(nome_completo) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(nome_completo, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT nome_completo) AS distinct_count FROM raw_susep
  UNION ALL
  SELECT 'raw_susep' AS table_name, 'indice_roubo_percentual' AS column_name, count(*) AS rows, count(*) - count(indice_roubo_percentual) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(indice_roubo_percentual, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT indice_roubo_percentual) AS distinct_count FROM raw_susep
  UNION ALL
  SELECT 'raw_susep' AS table_name, 'veiculos_expostos' AS column_name, count(*) AS rows, count(*) - count(veiculos_expostos) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(veiculos_expostos, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT veiculos_expostos) AS distinct_count FROM raw_susep
  UNION ALL
  SELECT 'raw_susep' AS table_name, 'numero_sinistros' AS column_name, count(*) AS rows, count(*) - count(numero_sinistros) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(numero_sinistros, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT numero_sinistros) AS distinct_count FROM raw_susep
  UNION ALL
  SELECT 'raw_susep' AS table_name, 'data_extracao' AS column_name, count(*) AS rows, count(*) - count(data_extracao) AS null_count,
    0 AS blank_count, count(DISTINCT data_extracao) AS distinct_count FROM raw_susep
  UNION ALL
  SELECT 'raw_susep' AS table_name, 'origem_arquivo' AS column_name, count(*) AS rows, count(*) - count(origem_arquivo) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(origem_arquivo, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT origem_arquivo) AS distinct_count FROM raw_susep
  UNION ALL
  SELECT 'raw_susep' AS table_name, 'data_ingestao' AS column_name, count(*) AS rows, count(*) - count(data_ingestao) AS null_count,
    0 AS blank_count, count(DISTINCT data_ingestao) AS distinct_count FROM raw_susep
  UNION ALL
  SELECT 'raw_seguros' AS table_name, 'marca' AS column_name, count(*) AS rows, count(*) - count(marca) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(marca, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT marca) AS distinct_count FROM raw_seguros
  UNION ALL
  SELECT 'raw_seguros' AS table_name, 'modelo' AS column_name, count(*) AS rows, count(*) - count(modelo) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(modelo, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT modelo) AS distinct_count FROM raw_seguros
  UNION ALL
  SELECT 'raw_seguros' AS table_name, 'seguradora' AS column_name, count(*) AS rows, count(*) - count(seguradora) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(seguradora, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT seguradora) AS distinct_count FROM raw_seguros
  UNION ALL
  SELECT 'raw_seguros' AS table_name, 'valor_seguro' AS column_name, count(*) AS rows, count(*) - count(valor_seguro) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(valor_seguro, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT valor_seguro) AS distinct_count FROM raw_seguros
  UNION ALL
  SELECT 'raw_seguros' AS table_name, 'franquia' AS column_name, count(*) AS rows, count(*) - count(franquia) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(franquia, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT franquia) AS distinct_count FROM raw_seguros
  UNION ALL
  SELECT 'raw_seguros' AS table_name, 'data_cotacao' AS column_name, count(*) AS rows, count(*) - count(data_cotacao) AS null_count,
    0 AS blank_count, count(DISTINCT data_cotacao) AS distinct_count FROM raw_seguros
  UNION ALL
  SELECT 'raw_seguros' AS table_name, 'origem_arquivo' AS column_name, count(*) AS rows, count(*) - count(origem_arquivo) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(origem_arquivo, '[\s\p{Z}\x{0B}\x{85}]*')) AS blank_count, count(DISTINCT origem_arquivo) AS distinct_count FROM raw_seguros
  UNION ALL
  SELECT 'raw_seguros' AS table_name, 'data_ingestao' AS column_name, count(*) AS rows, count(*) - count(data_ingestao) AS null_count,
    0 AS blank_count, count(DISTINCT data_ingestao) AS distinct_count FROM raw_seguros
)
SELECT c.table_name, c.column_name, CAST(c.rows AS BIGINT) AS rows, CAST(c.null_count AS BIGINT) AS null_count,
  CAST(c.blank_count AS BIGINT) AS blank_count, CAST(c.distinct_count AS BIGINT) AS distinct_count,
  CAST(d.duplicate_rows AS BIGINT) AS duplicate_rows
FROM cols c JOIN dups d ON d.table_name = c.table_name
