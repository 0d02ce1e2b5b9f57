-- needs: silver_prices
WITH l AS (
  SELECT origem_arquivo, data_referencia, date_diff('day', last_day(data_referencia), CAST(data_ingestao AS DATE)) AS lag
  FROM silver_prices WHERE data_referencia IS NOT NULL
)
SELECT origem_arquivo, CAST(count(*) AS BIGINT) AS rows, min(data_referencia) AS first_ref, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l WHERE lag > 31 GROUP BY origem_arquivo
