-- Student records of 2024 whose municipality the directory lists under the state with most 2024 records.
WITH st AS (SELECT id_municipio, min(sigla_uf) AS sigla_uf FROM diretorio_municipio GROUP BY id_municipio),
busiest AS (
    SELECT st.sigla_uf FROM alunos a JOIN st ON a.id_municipio = st.id_municipio
    WHERE a.ano = 2024 GROUP BY st.sigla_uf ORDER BY count(*) DESC, st.sigla_uf ASC LIMIT 1
)
SELECT * FROM alunos a
WHERE a.ano = 2024
  AND a.id_municipio IN (SELECT id_municipio FROM diretorio_municipio WHERE sigla_uf = (SELECT sigla_uf FROM busiest))
