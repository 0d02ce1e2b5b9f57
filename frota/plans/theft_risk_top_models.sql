-- needs: silver_risk
SELECT marca, rank, modelo, chave_join, indice_roubo_pct, veiculos_expostos, sinistro_rate_pct FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY marca ORDER BY indice_roubo_pct DESC) AS INTEGER) AS rank
  FROM silver_risk WHERE indice_roubo_pct IS NOT NULL
) WHERE rank <= 10
