SELECT ano, count(*) AS linhas FROM alunos GROUP BY ano
