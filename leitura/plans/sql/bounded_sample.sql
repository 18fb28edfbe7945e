-- requires: filter_by_dimension_state
SELECT * FROM filter_by_dimension_state
ORDER BY ano ASC NULLS LAST, id_municipio ASC NULLS LAST, id_escola ASC NULLS LAST, id_aluno ASC NULLS LAST,
         serie ASC NULLS LAST, rede ASC NULLS LAST, presenca ASC NULLS LAST, preenchimento_caderno ASC NULLS LAST,
         alfabetizado ASC NULLS LAST, proficiencia ASC NULLS LAST, peso_aluno ASC NULLS LAST
LIMIT 500
