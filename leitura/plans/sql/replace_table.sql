-- requires: best_row_per_key, clean_students, weighted_indicator
SELECT * FROM weighted_indicator
