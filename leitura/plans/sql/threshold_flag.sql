-- requires: student_codes, flagged_students
SELECT ano, id_aluno, proficiencia, alfabetizado_original, alfabetizado_calculado,
       alfabetizado_original <> alfabetizado_calculado AS divergente
FROM flagged_students
