-- requires: best_row_per_key, clean_students, weighted_indicator, unpivot_municipal_targets, latest_target
SELECT i.ano, i.id_municipio, i.indicador_alfabetizacao, t.ano_referencia, t.meta_alfabetizacao
FROM weighted_indicator i
JOIN latest_target t ON i.id_municipio = t.id_municipio AND i.ano = t.ano_meta
WHERE i.rede = '3' AND t.rede = '3'
