WITH known AS (SELECT DISTINCT id_municipio, id_municipio_6 FROM diretorio_municipio),
orphans AS (
    SELECT id_municipio, id_escola, count(*) AS linhas FROM alunos
    WHERE id_municipio NOT IN (SELECT id_municipio FROM known) GROUP BY ALL
), decided AS (
    SELECT o.*,
           (SELECT list(DISTINCT k.id_municipio) FROM known k WHERE trim(o.id_municipio, E' \t\n\r') IN (k.id_municipio, k.id_municipio_6)) AS by_code,
           (SELECT list(DISTINCT a.id_municipio) FROM alunos a WHERE a.id_escola = o.id_escola AND a.id_municipio IN (SELECT id_municipio FROM known)) AS by_school
    FROM orphans o
)
SELECT id_municipio, id_escola, linhas,
       CASE WHEN len(by_code) = 1 THEN by_code[1] WHEN len(by_school) = 1 THEN by_school[1] END AS id_municipio_corrigido,
       CASE WHEN len(by_code) = 1 THEN 'codigo' WHEN len(by_school) = 1 THEN 'escola' WHEN len(by_school) > 1 THEN 'escola_ambigua' ELSE 'desconhecido' END AS motivo
FROM decided
