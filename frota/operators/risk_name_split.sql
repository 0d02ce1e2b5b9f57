-- risk name split: brand, model and model key of every distinct non-NULL name cell
WITH n AS (
  SELECT DISTINCT nome_completo FROM raw_susep WHERE nome_completo IS NOT NULL
), s AS (
  SELECT nome_completo,
    regexp_replace(regexp_replace(upper(strip_accents(nome_completo)), '[\s\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS s
  FROM n
), c AS (
  SELECT *,
    CASE
      WHEN starts_with(s, 'AGRALE CAMINHOES ') THEN 'AGRALE CAMINHOES'
      WHEN starts_with(s, 'AGRALE TRATORES ') THEN 'AGRALE TRATORES'
      WHEN starts_with(s, 'MERCEDES BENZ ') THEN 'MERCEDES BENZ'
      WHEN starts_with(s, 'MERCEDES-BENZ ') THEN 'MERCEDES-BENZ'
      WHEN starts_with(s, 'ROLLS ROYCE ') THEN 'ROLLS ROYCE'
      WHEN starts_with(s, 'ALFA ROMEO ') THEN 'ALFA ROMEO'
      WHEN starts_with(s, 'LAND ROVER ') THEN 'LAND ROVER'
      WHEN starts_with(s, 'CHERY EQ ') THEN 'CHERY EQ'
    END AS compound
  FROM s
), parts AS (
  SELECT nome_completo,
    CASE WHEN strpos(s, ' - ') > 0 THEN trim(substr(s, 1, strpos(s, ' - ') - 1))
         WHEN compound IS NOT NULL THEN replace(compound, '-', ' ')
         WHEN strpos(s, ' ') > 0 THEN split_part(s, ' ', 1)
         ELSE s END AS marca_split,
    CASE WHEN strpos(s, ' - ') > 0 THEN trim(substr(s, strpos(s, ' - ') + 3))
         WHEN compound IS NOT NULL THEN trim(substr(s, length(compound) + 2))
         WHEN strpos(s, ' ') > 0 THEN trim(substr(s, strpos(s, ' ') + 1))
         ELSE '' END AS modelo_split
  FROM c
)
SELECT nome_completo, marca_split, modelo_split,
  array_to_string(list_filter(
    string_split(trim(regexp_replace(regexp_replace(upper(strip_accents(coalesce(modelo_split, ''))), '[^A-Z0-9 ]', ' ', 'g'), ' +', ' ', 'g')), ' '),
    lambda t: t <> '' AND NOT list_contains(['16V', '8V', 'FLEX', 'MT', 'AT', 'CVT', 'TURBO', 'TSI', 'MPI',
                                       'GASOLINA', 'ALCOOL', 'ETANOL', 'DIESEL', 'HIBRIDO', 'HYBRID'], t)), ' ') AS modelo_chave
FROM parts
