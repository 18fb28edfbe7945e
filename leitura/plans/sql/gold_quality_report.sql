-- requires: best_row_per_key, clean_students, weighted_indicator, unpivot_municipal_targets, latest_target, distinct_directory, pair_periods, indicator_evolution
-- given: targets_vs_results
SELECT 'metas_resultados_municipio' AS tabela, 'total_registros' AS metrica, (SELECT count(*) FROM targets_vs_results) AS valor
UNION ALL SELECT 'metas_resultados_municipio', 'indicador_nulo', (SELECT count(*) FROM targets_vs_results WHERE indicador_alfabetizacao IS NULL)
UNION ALL SELECT 'metas_resultados_municipio', 'meta_nula', (SELECT count(*) FROM targets_vs_results WHERE meta_alfabetizacao IS NULL)
UNION ALL SELECT 'metas_resultados_municipio', 'diferenca_nula', (SELECT count(*) FROM targets_vs_results WHERE diferenca_meta IS NULL)
UNION ALL SELECT 'metas_resultados_municipio', 'municipio_nulo', (SELECT count(*) FROM targets_vs_results WHERE nome_municipio IS NULL)
UNION ALL SELECT 'metas_resultados_municipio', 'duplicados',
       (SELECT count(*) FROM (SELECT 1 FROM targets_vs_results GROUP BY ano, id_municipio HAVING count(*) > 1))
UNION ALL SELECT 'evolucao_indicador_municipio', 'total_registros', (SELECT count(*) FROM indicator_evolution)
UNION ALL SELECT 'evolucao_indicador_municipio', 'indicador_2023_nulo', (SELECT count(*) FROM indicator_evolution WHERE indicador_2023 IS NULL)
UNION ALL SELECT 'evolucao_indicador_municipio', 'indicador_2024_nulo', (SELECT count(*) FROM indicator_evolution WHERE indicador_2024 IS NULL)
UNION ALL SELECT 'evolucao_indicador_municipio', 'variacao_nula', (SELECT count(*) FROM indicator_evolution WHERE variacao_pontos IS NULL)
UNION ALL SELECT 'evolucao_indicador_municipio', 'municipio_nulo', (SELECT count(*) FROM indicator_evolution WHERE nome_municipio IS NULL)
UNION ALL SELECT 'evolucao_indicador_municipio', 'duplicados',
       (SELECT count(*) FROM (SELECT 1 FROM indicator_evolution GROUP BY id_municipio HAVING count(*) > 1))
