-- requires: best_row_per_key, clean_students, weighted_indicator, pair_periods, distinct_directory
SELECT p.id_municipio, d.nome AS nome_municipio, d.sigla_uf, d.nome_uf, d.nome_regiao,
       p.indicador_2023, p.indicador_2024,
       round((p.indicador_2024 - p.indicador_2023) * 100.0) / 100.0 + 0.0 AS variacao_pontos,
       CASE WHEN p.indicador_2024 > p.indicador_2023 THEN 'MELHOROU'
            WHEN p.indicador_2024 < p.indicador_2023 THEN 'PIOROU' ELSE 'ESTAVEL' END AS situacao_evolucao
FROM pair_periods p
LEFT JOIN distinct_directory d ON p.id_municipio = d.id_municipio
