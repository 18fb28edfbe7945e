-- requires: best_row_per_key, clean_students
-- Every row beside the mean of each unit it belongs to; variances are means of squared differences between neighbouring levels.
WITH tested AS (
    SELECT c.ano, c.id_municipio, c.id_escola, s.sigla_uf, proficiencia AS x, peso_aluno AS w
    FROM clean_students c
    LEFT JOIN (SELECT id_municipio, min(sigla_uf) AS sigla_uf FROM diretorio_municipio GROUP BY id_municipio) s ON c.id_municipio = s.id_municipio
    WHERE registro_valido AND proficiencia IS NOT NULL AND NOT isnan(proficiencia) AND peso_aluno > 0
), means AS (
    SELECT ano, w, x,
           sum(w * x) OVER (PARTITION BY ano, sigla_uf, id_municipio, id_escola) / sum(w) OVER (PARTITION BY ano, sigla_uf, id_municipio, id_escola) AS escola,
           sum(w * x) OVER (PARTITION BY ano, sigla_uf, id_municipio) / sum(w) OVER (PARTITION BY ano, sigla_uf, id_municipio) AS municipio,
           sum(w * x) OVER (PARTITION BY ano, sigla_uf) / sum(w) OVER (PARTITION BY ano, sigla_uf) AS uf,
           sum(w * x) OVER (PARTITION BY ano) / sum(w) OVER (PARTITION BY ano) AS pais
    FROM tested
), parts AS (
    SELECT ano, sum(w * (uf - pais) ** 2) / sum(w) AS u, sum(w * (municipio - uf) ** 2) / sum(w) AS m,
           sum(w * (escola - municipio) ** 2) / sum(w) AS e, sum(w * (x - escola) ** 2) / sum(w) AS a
    FROM means GROUP BY ano
)
SELECT ano, nivel, round(v, 4) AS variancia,
       CASE WHEN round(u, 4) + round(m, 4) + round(e, 4) + round(a, 4) > 0 THEN round(100 * v / (u + m + e + a), 4) END AS participacao
FROM (
    SELECT *, 'uf' AS nivel, u AS v FROM parts UNION ALL SELECT *, 'municipio', m FROM parts
    UNION ALL SELECT *, 'escola', e FROM parts UNION ALL SELECT *, 'aluno', a FROM parts
)
