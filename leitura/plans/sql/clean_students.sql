-- requires: best_row_per_key
SELECT ano, id_municipio, id_escola, id_aluno, serie, rede,
       CASE WHEN regexp_full_match(t_p, '\+?0*1') THEN true WHEN regexp_full_match(t_p, '[+-]?[0-9]+') THEN false END AS presenca,
       CASE WHEN regexp_full_match(t_c, '\+?0*1') THEN true WHEN regexp_full_match(t_c, '[+-]?[0-9]+') THEN false END AS preenchimento_caderno,
       coalesce(CASE WHEN regexp_full_match(t_a, '\+?0*1') THEN true WHEN regexp_full_match(t_a, '[+-]?[0-9]+') THEN false END, false) AS alfabetizado_original,
       proficiencia,
       CASE WHEN isnan(proficiencia) THEN false ELSE proficiencia >= 743 END AS alfabetizado_calculado,
       peso_aluno,
       (CASE WHEN regexp_full_match(t_p, '\+?0*1') THEN true WHEN regexp_full_match(t_p, '[+-]?[0-9]+') THEN false END)
       AND (CASE WHEN regexp_full_match(t_c, '\+?0*1') THEN true WHEN regexp_full_match(t_c, '[+-]?[0-9]+') THEN false END) AS registro_valido
FROM (
    SELECT *,
           regexp_replace(presenca, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_p,
           regexp_replace(preenchimento_caderno, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_c,
           regexp_replace(alfabetizado, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_a
    FROM best_row_per_key
)
