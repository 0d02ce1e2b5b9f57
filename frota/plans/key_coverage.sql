-- needs: vehicle_360, silver_prices, silver_risk, quote_stats
WITH k AS (SELECT DISTINCT marca, chave_join FROM vehicle_360),
f AS (
  SELECT k.marca, k.chave_join,
    k.chave_join IS NOT NULL AND r.chave_join IS NOT NULL AS r_, k.chave_join IS NOT NULL AND q.chave_join IS NOT NULL AS q_
  FROM k LEFT JOIN silver_risk r ON r.chave_join = k.chave_join LEFT JOIN quote_stats q ON q.chave_join = k.chave_join
),
pk AS (SELECT DISTINCT regexp_replace(lower(translate(marca || ' ' || modelo,
           'áàâãäéèêëíìîïóòôõöúùûüçÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ', 'aaaaaeeeeiiiiooooouuuucAAAAAEEEEIIIIOOOOOUUUUC')), '[^a-z0-9]+', '_', 'g') AS chave_join
       FROM silver_prices),
u AS (SELECT CAST(count(*) AS BIGINT) AS n FROM silver_risk r WHERE NOT EXISTS (SELECT 1 FROM pk WHERE pk.chave_join = r.chave_join))
SELECT marca, CAST(count(*) FILTER (WHERE chave_join IS NOT NULL) AS BIGINT) AS price_keys,
  CAST(count(*) FILTER (WHERE r_) AS BIGINT) AS with_risk, CAST(count(*) FILTER (WHERE q_) AS BIGINT) AS with_quotes,
  CAST(count(*) FILTER (WHERE r_ AND q_) AS BIGINT) AS with_both, (SELECT n FROM u) AS unmatched_risk_keys
FROM f GROUP BY marca
