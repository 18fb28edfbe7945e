-- requires: best_row_per_key, clean_students, weighted_indicator
SELECT * FROM weighted_indicator
WHERE rede = '3' AND ano IN (2023, 2024) AND indicador_alfabetizacao IS NOT NULL
