-- Every municipality beside every other one, nearest first.
WITH one AS (
    SELECT id_municipio, ano, avg(DISTINCT taxa_alfabetizacao) AS taxa,
           [avg(DISTINCT proporcao_aluno_nivel_0), avg(DISTINCT proporcao_aluno_nivel_1), avg(DISTINCT proporcao_aluno_nivel_2),
            avg(DISTINCT proporcao_aluno_nivel_3), avg(DISTINCT proporcao_aluno_nivel_4), avg(DISTINCT proporcao_aluno_nivel_5),
            avg(DISTINCT proporcao_aluno_nivel_6), avg(DISTINCT proporcao_aluno_nivel_7), avg(DISTINCT proporcao_aluno_nivel_8)] AS niveis
    FROM municipio WHERE rede = '3' GROUP BY id_municipio, ano
), compared AS (
    SELECT a.id_municipio, b.taxa - a.taxa AS variacao, a.niveis
    FROM one a JOIN one b ON a.id_municipio = b.id_municipio AND a.ano = 2023 AND b.ano = 2024
    WHERE a.taxa IS NOT NULL AND b.taxa IS NOT NULL AND list_count(a.niveis) = 9
), near AS (
    SELECT a.id_municipio, b.id_municipio AS par, b.variacao,
           row_number() OVER (PARTITION BY a.id_municipio ORDER BY round(list_distance(a.niveis, b.niveis) ** 2, 4), b.id_municipio) AS n
    FROM compared a JOIN compared b ON a.id_municipio <> b.id_municipio
), mean AS (
    SELECT id_municipio, list(par ORDER BY n) AS pares, avg(variacao) AS m FROM near WHERE n <= 10 GROUP BY id_municipio
)
SELECT id_municipio, coalesce(pares, []) AS pares, round(variacao * 100.0) / 100.0 + 0.0 AS variacao,
       round(m * 100.0) / 100.0 + 0.0 AS variacao_pares, round((variacao - m) * 100.0) / 100.0 + 0.0 AS diferenca
FROM compared LEFT JOIN mean USING (id_municipio)
