-- requires: best_row_per_key, clean_students
SELECT ano, id_municipio, avaliados, divergencias,
       round((100.0 * (divergencias / nullif(avaliados, 0))) * 100.0) / 100.0 + 0.0 AS pct_divergencia
FROM (
    SELECT ano, id_municipio, count(alfabetizado_calculado) AS avaliados,
           count(*) FILTER (WHERE alfabetizado_original <> alfabetizado_calculado) AS divergencias
    FROM clean_students GROUP BY ano, id_municipio
)
