-- requires: best_row_per_key, clean_students
SELECT ano, sigla_uf, rede, qtd_alunos, peso_total, peso_alfabetizados,
       round((100.0 * (peso_alfabetizados / nullif(peso_total, 0))) * 100.0) / 100.0 + 0.0 AS indicador_alfabetizacao
FROM (
    SELECT c.ano, s.sigla_uf, c.rede, count(*) AS qtd_alunos,
           sum(CASE WHEN registro_valido THEN peso_aluno ELSE 0.0 END) AS peso_total,
           sum(CASE WHEN registro_valido AND alfabetizado_calculado THEN peso_aluno ELSE 0.0 END) AS peso_alfabetizados
    FROM clean_students c
    LEFT JOIN (SELECT id_municipio, min(sigla_uf) AS sigla_uf FROM diretorio_municipio GROUP BY id_municipio) s
      ON c.id_municipio = s.id_municipio
    GROUP BY c.ano, s.sigla_uf, c.rede
)
