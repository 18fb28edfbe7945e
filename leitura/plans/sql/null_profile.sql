-- requires: best_row_per_key, clean_students, weighted_indicator, unpivot_municipal_targets, latest_target, distinct_directory
-- given: targets_vs_results
SELECT count(*) AS total_registros,
       count(*) FILTER (WHERE indicador_alfabetizacao IS NULL) AS indicador_nulo,
       count(*) FILTER (WHERE meta_alfabetizacao IS NULL) AS meta_nula,
       count(*) FILTER (WHERE diferenca_meta IS NULL) AS diferenca_nula,
       count(*) FILTER (WHERE nome_municipio IS NULL) AS municipio_nulo
FROM targets_vs_results
