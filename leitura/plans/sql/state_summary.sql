-- requires: best_row_per_key, clean_students, weighted_indicator, unpivot_municipal_targets, latest_target, distinct_directory
-- given: targets_vs_results
SELECT ano, sigla_uf, count(*) AS total_municipios,
       round((CAST(sum(CAST(indicador_alfabetizacao AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(indicador_alfabetizacao), 0)) * 100.0) / 100.0 + 0.0 AS media_indicador,
       round((CAST(sum(CAST(meta_alfabetizacao AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(meta_alfabetizacao), 0)) * 100.0) / 100.0 + 0.0 AS media_meta,
       count(*) FILTER (WHERE atingiu_meta) AS municipios_atingiram_meta,
       round((100.0 * (count(*) FILTER (WHERE atingiu_meta) / count(*))) * 100.0) / 100.0 + 0.0 AS percentual_atingiram_meta
FROM targets_vs_results
GROUP BY ano, sigla_uf
