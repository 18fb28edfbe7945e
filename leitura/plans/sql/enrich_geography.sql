-- requires: best_row_per_key, clean_students, weighted_indicator, distinct_directory
SELECT i.ano, i.id_municipio, i.rede, i.indicador_alfabetizacao, d.nome AS nome_municipio, d.sigla_uf,
       d.nome_uf, d.nome_regiao, d.capital_uf
FROM weighted_indicator i LEFT JOIN distinct_directory d ON i.id_municipio = d.id_municipio
