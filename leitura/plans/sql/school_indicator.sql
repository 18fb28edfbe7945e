-- requires: best_row_per_key, clean_students
SELECT ano, id_municipio, id_escola, rede, qtd_alunos, peso_total, peso_alfabetizados,
       round((100.0 * (peso_alfabetizados / nullif(peso_total, 0))) * 100.0) / 100.0 + 0.0 AS indicador_alfabetizacao
FROM (
    SELECT ano, id_municipio, id_escola, rede, count(*) AS qtd_alunos,
           sum(CASE WHEN registro_valido THEN peso_aluno ELSE 0.0 END) AS peso_total,
           sum(CASE WHEN registro_valido AND alfabetizado_calculado THEN peso_aluno ELSE 0.0 END) AS peso_alfabetizados
    FROM clean_students
    GROUP BY ano, id_municipio, id_escola, rede
)
