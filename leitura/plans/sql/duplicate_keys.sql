SELECT (SELECT count(*) FROM (SELECT DISTINCT id_aluno, ano FROM alunos)) AS chaves,
       (SELECT count(*) FROM (SELECT id_aluno, ano FROM alunos GROUP BY id_aluno, ano HAVING count(*) > 1)) AS duplicados,
       (SELECT count(*) FROM alunos) - (SELECT count(*) FROM (SELECT DISTINCT id_aluno, ano FROM alunos)) AS excedentes,
       (SELECT count(*) FROM alunos) - (SELECT count(*) FROM (SELECT DISTINCT * FROM alunos)) AS linhas_repetidas
