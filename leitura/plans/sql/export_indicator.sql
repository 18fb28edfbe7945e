-- requires: best_row_per_key, clean_students, weighted_indicator
SELECT ano, id_municipio, rede, qtd_alunos AS total_alunos, peso_total, peso_alfabetizados,
       indicador_alfabetizacao AS indicador
FROM weighted_indicator
