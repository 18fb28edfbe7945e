-- requires: student_codes
-- Code flags of every raw record: true for an integer numeral equal to 1, false for other integers, else NULL.
SELECT ano, id_municipio, id_escola, id_aluno, serie, rede, proficiencia, peso_aluno,
       CASE WHEN regexp_full_match(t_presenca, '\+?0*1') THEN true
            WHEN regexp_full_match(t_presenca, '[+-]?[0-9]+') THEN false END AS presenca,
       CASE WHEN regexp_full_match(t_caderno, '\+?0*1') THEN true
            WHEN regexp_full_match(t_caderno, '[+-]?[0-9]+') THEN false END AS preenchimento_caderno,
       coalesce(CASE WHEN regexp_full_match(t_alfabetizado, '\+?0*1') THEN true
                     WHEN regexp_full_match(t_alfabetizado, '[+-]?[0-9]+') THEN false END, false) AS alfabetizado_original,
       CASE WHEN isnan(proficiencia) THEN false ELSE proficiencia >= 743 END AS alfabetizado_calculado
FROM student_codes
