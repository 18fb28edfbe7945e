SELECT id_municipio, count(*) AS linhas, count(DISTINCT id_aluno) AS alunos, count(DISTINCT ano) AS anos
FROM alunos
WHERE id_municipio IS NOT NULL
  AND id_municipio NOT IN (SELECT id_municipio FROM diretorio_municipio WHERE id_municipio IS NOT NULL)
GROUP BY id_municipio
