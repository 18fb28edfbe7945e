-- requires: best_row_per_key, clean_students, weighted_indicator
WITH pub AS (
    SELECT ano, id_municipio, rede, avg(taxa_alfabetizacao) AS pub
    FROM (SELECT DISTINCT ano, id_municipio, rede, taxa_alfabetizacao FROM municipio WHERE taxa_alfabetizacao IS NOT NULL)
    GROUP BY ano, id_municipio, rede
)
SELECT i.ano, i.rede, count(*) AS pares,
       round(avg(abs(i.indicador_alfabetizacao - p.pub)) * 100.0) / 100.0 + 0.0 AS media_diferenca_abs,
       round(max(abs(i.indicador_alfabetizacao - p.pub)) * 100.0) / 100.0 + 0.0 AS maior_diferenca_abs
FROM weighted_indicator i JOIN pub p ON i.ano = p.ano AND i.id_municipio = p.id_municipio AND i.rede = p.rede
WHERE i.indicador_alfabetizacao IS NOT NULL
GROUP BY i.ano, i.rede
