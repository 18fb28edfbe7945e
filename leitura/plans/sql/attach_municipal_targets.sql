-- requires: best_row_per_key, clean_students, weighted_indicator, unpivot_municipal_targets
SELECT i.ano, i.id_municipio, i.rede, i.indicador_alfabetizacao, t.ano_referencia, t.ano_meta, t.meta_alfabetizacao,
       round((i.indicador_alfabetizacao - t.meta_alfabetizacao) * 100.0) / 100.0 + 0.0 AS diferenca_meta
FROM weighted_indicator i
LEFT JOIN unpivot_municipal_targets t
  ON i.id_municipio = t.id_municipio AND i.rede = t.rede AND i.ano = t.ano_referencia
