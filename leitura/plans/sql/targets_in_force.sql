-- requires: best_row_per_key, clean_students, weighted_indicator, unpivot_municipal_targets
SELECT ano, id_municipio, rede, ano_meta, indicador_alfabetizacao, vigente.ano_referencia AS ano_referencia, vigente.meta AS meta_vigente, atual.meta AS meta_atual,
       round((indicador_alfabetizacao - vigente.meta) * 100.0) / 100.0 + 0.0 AS diferenca_meta,
       round((atual.meta - vigente.meta) * 100.0) / 100.0 + 0.0 AS revisao
FROM (
    SELECT i.ano, i.id_municipio, i.rede, t.ano_meta, i.indicador_alfabetizacao,
           max({'ano_referencia': t.ano_referencia, 'meta': t.meta_alfabetizacao}) FILTER (WHERE t.ano_referencia <= i.ano) AS vigente,
           max({'ano_referencia': t.ano_referencia, 'meta': t.meta_alfabetizacao}) AS atual
    FROM weighted_indicator i
    JOIN unpivot_municipal_targets t ON t.id_municipio = i.id_municipio AND t.rede = i.rede AND t.ano_meta >= i.ano
    GROUP BY ALL
)
