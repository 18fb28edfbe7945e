-- requires: best_row_per_key, clean_students
SELECT grouping(ano) = 1 AS todos_anos, ano,
       CASE WHEN grouping(nome_regiao) = 1 THEN 'brasil' WHEN grouping(sigla_uf) = 1 THEN 'regiao' ELSE 'uf' END AS lugar,
       nome_regiao, sigla_uf, grouping(rede) = 1 AS todas_redes, rede,
       count(DISTINCT id_aluno) AS alunos, count(DISTINCT id_escola) AS escolas, count(DISTINCT c.id_municipio) AS municipios,
       round((100.0 * (sum(CASE WHEN registro_valido AND alfabetizado_calculado THEN peso_aluno ELSE 0.0 END)
                       / nullif(sum(CASE WHEN registro_valido THEN peso_aluno ELSE 0.0 END), 0))) * 100.0) / 100.0 + 0.0 AS indicador_alfabetizacao
FROM clean_students c
LEFT JOIN (SELECT id_municipio, min(nome_regiao) AS nome_regiao, min(sigla_uf) AS sigla_uf FROM diretorio_municipio GROUP BY id_municipio) d
       ON c.id_municipio = d.id_municipio
GROUP BY GROUPING SETS (
    (ano, nome_regiao, sigla_uf, rede), (ano, nome_regiao, sigla_uf), (ano, nome_regiao, rede), (ano, nome_regiao), (ano, rede), (ano),
    (nome_regiao, sigla_uf, rede), (nome_regiao, sigla_uf), (nome_regiao, rede), (nome_regiao), (rede), ()
)
