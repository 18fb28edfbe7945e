-- requires: student_codes, flagged_students
SELECT ano, id_aluno, id_escola, proficiencia, peso_aluno, presenca, preenchimento_caderno,
       presenca AND preenchimento_caderno AS registro_valido
FROM flagged_students
