-- requires: best_row_per_key, clean_students, weighted_indicator
SELECT a.id_municipio, a.indicador_alfabetizacao AS indicador_2023, b.indicador_alfabetizacao AS indicador_2024
FROM weighted_indicator a
JOIN weighted_indicator b ON a.id_municipio = b.id_municipio
WHERE a.ano = 2023 AND b.ano = 2024 AND a.rede = '3' AND b.rede = '3'
  AND a.indicador_alfabetizacao IS NOT NULL AND b.indicador_alfabetizacao IS NOT NULL
