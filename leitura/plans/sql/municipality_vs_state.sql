-- requires: best_row_per_key, clean_students, weighted_indicator
WITH st AS (SELECT id_municipio, min(sigla_uf) AS sigla_uf FROM diretorio_municipio GROUP BY id_municipio),
state_rate AS (
    SELECT ano, sigla_uf, rede,
           round((100.0 * (sum(peso_alfabetizados) / nullif(sum(peso_total), 0))) * 100.0) / 100.0 + 0.0 AS indicador_uf
    FROM weighted_indicator i JOIN st USING (id_municipio)
    GROUP BY ano, sigla_uf, rede
)
SELECT i.ano, i.id_municipio, st.sigla_uf, i.rede, i.indicador_alfabetizacao, r.indicador_uf,
       round((i.indicador_alfabetizacao - r.indicador_uf) * 100.0) / 100.0 + 0.0 AS diferenca_uf
FROM weighted_indicator i
LEFT JOIN st ON i.id_municipio = st.id_municipio
LEFT JOIN state_rate r ON i.ano = r.ano AND st.sigla_uf = r.sigla_uf AND i.rede = r.rede
