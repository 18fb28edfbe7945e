-- Highest-scoring record per (id_aluno, ano); NaN below numbers, NULL below NaN; total tie order.
SELECT ano, id_municipio, id_escola, id_aluno, serie, rede, presenca, preenchimento_caderno,
       alfabetizado, proficiencia, peso_aluno
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id_aluno, ano
        ORDER BY CASE WHEN proficiencia IS NULL THEN 2 WHEN isnan(proficiencia) THEN 1 ELSE 0 END,
                 proficiencia DESC,
                 id_municipio ASC NULLS LAST, id_escola ASC NULLS LAST, serie ASC NULLS LAST,
                 rede ASC NULLS LAST, presenca ASC NULLS LAST, preenchimento_caderno ASC NULLS LAST,
                 alfabetizado ASC NULLS LAST, peso_aluno ASC NULLS LAST) AS rn
    FROM alunos
) WHERE rn = 1
