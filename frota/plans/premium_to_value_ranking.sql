-- needs: vehicle_360
SELECT CAST(row_number() OVER (ORDER BY premio_anual_vs_valor_pct DESC, chave_join ASC NULLS LAST, ano_modelo ASC NULLS LAST,
         combustivel ASC NULLS LAST, valor_fipe ASC NULLS LAST) AS INTEGER) AS position, *
FROM (SELECT DISTINCT chave_join, ano_modelo, combustivel, valor_fipe, premio_anual_vs_valor_pct, risco_bucket
      FROM vehicle_360 WHERE premio_anual_vs_valor_pct IS NOT NULL)
ORDER BY position LIMIT 100
