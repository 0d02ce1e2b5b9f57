-- needs: silver_quotes_timed
WITH b AS (
  SELECT upper(seguradora_padrao) AS seguradora, date_trunc('month', CAST(timezone('UTC', data_cotacao) AS DATE)) AS mes,
         chave_join, valor_seguro
  FROM silver_quotes_timed WHERE seguradora_padrao IS NOT NULL AND data_cotacao IS NOT NULL
), a AS (
  SELECT seguradora, CAST(mes AS DATE) AS mes, CAST(count(*) AS BIGINT) AS quotes, CAST(count(DISTINCT chave_join) AS BIGINT) AS vehicles,
         avg(valor_seguro) AS premio_medio FROM b GROUP BY ALL
)
SELECT *, quotes / sum(quotes) OVER (PARTITION BY mes) * 100 AS share_pct FROM a
