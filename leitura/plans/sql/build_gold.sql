-- requires: best_row_per_key, clean_students, weighted_indicator, unpivot_municipal_targets, latest_target, distinct_directory, pair_periods, indicator_evolution, state_summary
-- given: targets_vs_results
SELECT 'metas_resultados_municipio' AS tabela, (SELECT count(*) FROM targets_vs_results) AS linhas
UNION ALL SELECT 'evolucao_indicador_municipio', (SELECT count(*) FROM indicator_evolution)
UNION ALL SELECT 'resumo_uf', (SELECT count(*) FROM state_summary)
