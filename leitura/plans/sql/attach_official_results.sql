-- requires: best_row_per_key, clean_students, weighted_indicator
SELECT i.ano, i.id_municipio, i.rede, i.qtd_alunos, i.indicador_alfabetizacao, m.serie, m.taxa_alfabetizacao, m.media_portugues
FROM weighted_indicator i
LEFT JOIN municipio m ON i.ano = m.ano AND i.id_municipio = m.id_municipio AND i.rede = m.rede
