-- requires: best_row_per_key, clean_students, weighted_indicator
SELECT a.id_municipio, a.rede, a.indicador_alfabetizacao AS indicador_2023, b.indicador_alfabetizacao AS indicador_2024,
       round((b.indicador_alfabetizacao - a.indicador_alfabetizacao) * 100.0) / 100.0 + 0.0 AS variacao_pontos,
       CASE WHEN b.indicador_alfabetizacao > a.indicador_alfabetizacao THEN 'MELHOROU'
            WHEN b.indicador_alfabetizacao < a.indicador_alfabetizacao THEN 'PIOROU' ELSE 'ESTAVEL' END AS situacao_evolucao
FROM weighted_indicator a
JOIN weighted_indicator b ON a.id_municipio = b.id_municipio AND a.rede = b.rede
WHERE a.ano = 2023 AND b.ano = 2024
  AND a.indicador_alfabetizacao IS NOT NULL AND b.indicador_alfabetizacao IS NOT NULL
