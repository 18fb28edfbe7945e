-- requires: event_payloads, decode_events, dedup_redeliveries, stream_clean
SELECT ano, total_alunos, alunos_validos, total_alunos - alunos_validos AS alunos_invalidos,
       round((100.0 * (alunos_validos / total_alunos)) * 100.0) / 100.0 + 0.0 AS pct_validos,
       divergencias, municipios
FROM (
    SELECT ano, count(*) AS total_alunos,
           count(*) FILTER (WHERE registro_valido) AS alunos_validos,
           count(*) FILTER (WHERE alfabetizado_original <> alfabetizado_calculado) AS divergencias,
           count(DISTINCT id_municipio) AS municipios
    FROM stream_clean GROUP BY ano
)
