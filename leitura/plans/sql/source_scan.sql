SELECT * FROM alunos
