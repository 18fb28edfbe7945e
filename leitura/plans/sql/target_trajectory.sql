-- requires: best_row_per_key, clean_students, weighted_indicator, unpivot_municipal_targets, latest_target
SELECT i.id_municipio, t.ano_meta, i.indicador_alfabetizacao AS indicador_2024, t.meta_alfabetizacao,
       round((t.meta_alfabetizacao - i.indicador_alfabetizacao) * 100.0) / 100.0 + 0.0 AS pontos_necessarios,
       round(((t.meta_alfabetizacao - i.indicador_alfabetizacao) / (t.ano_meta - 2024)) * 100.0) / 100.0 + 0.0 AS pontos_por_ano
FROM weighted_indicator i
JOIN latest_target t ON i.id_municipio = t.id_municipio
WHERE i.rede = '3' AND i.ano = 2024 AND i.indicador_alfabetizacao IS NOT NULL
  AND t.rede = '3' AND t.ano_meta BETWEEN 2025 AND 2030
