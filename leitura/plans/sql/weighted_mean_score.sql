-- requires: best_row_per_key, clean_students
SELECT ano, id_municipio, rede,
       count(*) FILTER (WHERE registro_valido AND proficiencia IS NOT NULL AND NOT isnan(proficiencia) AND peso_aluno IS NOT NULL) AS alunos_com_nota,
       round((sum(peso_aluno * proficiencia) FILTER (WHERE registro_valido AND proficiencia IS NOT NULL AND NOT isnan(proficiencia) AND peso_aluno IS NOT NULL)
              / nullif(sum(peso_aluno) FILTER (WHERE registro_valido AND proficiencia IS NOT NULL AND NOT isnan(proficiencia) AND peso_aluno IS NOT NULL), 0)) * 100.0) / 100.0 + 0.0 AS media_proficiencia
FROM clean_students
GROUP BY ano, id_municipio, rede
