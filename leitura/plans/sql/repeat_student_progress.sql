-- requires: best_row_per_key, clean_students
WITH tested AS (
    SELECT * FROM clean_students WHERE id_aluno IS NOT NULL AND registro_valido AND proficiencia IS NOT NULL AND NOT isnan(proficiencia)
)
SELECT s.sigla_uf, count(*) AS alunos,
       count(*) FILTER (WHERE NOT a.alfabetizado_calculado AND b.alfabetizado_calculado) AS aprenderam,
       count(*) FILTER (WHERE a.alfabetizado_calculado AND NOT b.alfabetizado_calculado) AS regrediram,
       count(*) FILTER (WHERE a.alfabetizado_calculado AND b.alfabetizado_calculado) AS seguem_alfabetizados,
       count(*) FILTER (WHERE NOT a.alfabetizado_calculado AND NOT b.alfabetizado_calculado) AS seguem_nao_alfabetizados,
       round(sum(b.peso_aluno * (b.proficiencia - a.proficiencia)) / nullif(sum(b.peso_aluno), 0) * 100.0) / 100.0 + 0.0 AS variacao_media
FROM tested a
JOIN tested b ON a.id_aluno = b.id_aluno AND a.ano = 2023 AND b.ano = 2024
LEFT JOIN (SELECT id_municipio, min(sigla_uf) AS sigla_uf FROM diretorio_municipio GROUP BY id_municipio) s ON b.id_municipio = s.id_municipio
GROUP BY s.sigla_uf
