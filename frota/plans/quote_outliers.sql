-- needs: silver_quotes
WITH b AS (SELECT * FROM silver_quotes WHERE chave_join IS NOT NULL AND valor_seguro IS NOT NULL),
m AS (SELECT chave_join, median(valor_seguro) AS mediana FROM b GROUP BY chave_join)
SELECT b.chave_join, b.seguradora_padrao, b.valor_seguro, m.mediana, b.valor_seguro / m.mediana AS ratio, b.data_ingestao
FROM b JOIN m USING (chave_join)
WHERE m.mediana <> 0 AND (b.valor_seguro > 3 * m.mediana OR b.valor_seguro < m.mediana / 3)
