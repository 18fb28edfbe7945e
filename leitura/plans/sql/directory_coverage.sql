WITH ids AS (SELECT DISTINCT id_municipio FROM diretorio_municipio WHERE id_municipio IS NOT NULL),
years AS (SELECT ano FROM municipio WHERE ano IS NOT NULL UNION SELECT ano FROM alunos WHERE ano IS NOT NULL)
SELECT y.ano,
       (SELECT count(*) FROM ids) AS municipios_diretorio,
       (SELECT count(DISTINCT m.id_municipio) FROM municipio m WHERE m.ano = y.ano AND m.id_municipio IN (SELECT id_municipio FROM ids)) AS com_resultado,
       (SELECT count(*) FROM ids) - (SELECT count(DISTINCT m.id_municipio) FROM municipio m WHERE m.ano = y.ano AND m.id_municipio IN (SELECT id_municipio FROM ids)) AS sem_resultado,
       (SELECT count(DISTINCT a.id_municipio) FROM alunos a WHERE a.ano = y.ano AND a.id_municipio IN (SELECT id_municipio FROM ids)) AS com_alunos
FROM years y
