-- requires: best_row_per_key, clean_students, weighted_indicator, unpivot_municipal_targets, attach_municipal_targets, unpivot_national_targets
SELECT a.ano, a.id_municipio, a.rede, a.ano_meta, a.meta_alfabetizacao, b.meta_alfabetizacao AS meta_brasil
FROM attach_municipal_targets a
LEFT JOIN unpivot_national_targets b
  ON a.ano = b.ano_referencia AND a.ano_meta = b.ano_meta
 AND (a.rede = b.rede OR (a.rede IN ('1', '2', '3') AND b.rede = 'Pública'))
