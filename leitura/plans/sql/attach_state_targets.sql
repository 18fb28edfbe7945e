-- requires: best_row_per_key, clean_students, weighted_indicator, unpivot_municipal_targets, attach_municipal_targets, distinct_directory, unpivot_state_targets
SELECT a.ano, a.id_municipio, a.rede, d.sigla_uf, a.ano_meta, a.meta_alfabetizacao, s.meta_alfabetizacao AS meta_uf
FROM attach_municipal_targets a
LEFT JOIN distinct_directory d ON a.id_municipio = d.id_municipio
LEFT JOIN unpivot_state_targets s
  ON d.sigla_uf = s.sigla_uf AND a.ano = s.ano_referencia AND a.ano_meta = s.ano_meta
 AND (a.rede = s.rede OR (a.rede IN ('1', '2', '3') AND s.rede = 'Pública'))
