-- Exact distinct counts; the job's estimate must lie within 3% of alunos_estimados.
SELECT ano, count(*) AS linhas, CAST(count(DISTINCT id_aluno) AS DOUBLE) AS alunos_estimados
FROM alunos WHERE ano IS NOT NULL GROUP BY ano
