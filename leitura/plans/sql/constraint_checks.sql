-- requires: best_row_per_key, clean_students, weighted_indicator, distinct_directory
SELECT 'unique' AS regra, 'alunos_tratados' AS tabela, 'id_aluno,ano' AS colunas,
       (SELECT count(*) FROM (SELECT 1 FROM clean_students GROUP BY id_aluno, ano HAVING count(*) > 1)) AS violacoes
UNION ALL SELECT 'unique', 'indicador_municipio', 'ano,id_municipio,rede',
       (SELECT count(*) FROM (SELECT 1 FROM weighted_indicator GROUP BY ano, id_municipio, rede HAVING count(*) > 1))
UNION ALL SELECT 'unique', 'diretorio_municipio_tratado', 'id_municipio',
       (SELECT count(*) FROM (SELECT 1 FROM distinct_directory GROUP BY id_municipio HAVING count(*) > 1))
UNION ALL SELECT 'unique', 'municipio_tratado', 'ano,id_municipio,serie,rede',
       (SELECT count(*) FROM (SELECT 1 FROM municipio GROUP BY ano, id_municipio, serie, rede HAVING count(*) > 1))
UNION ALL SELECT 'not_null', 'alunos_tratados', 'id_aluno,ano',
       (SELECT count(*) FROM clean_students WHERE id_aluno IS NULL OR ano IS NULL)
UNION ALL SELECT 'not_null', 'indicador_municipio', 'indicador_alfabetizacao',
       (SELECT count(*) FROM weighted_indicator WHERE indicador_alfabetizacao IS NULL)
UNION ALL SELECT 'relationships', 'indicador_municipio', 'id_municipio',
       (SELECT count(*) FROM weighted_indicator WHERE id_municipio IS NOT NULL
          AND id_municipio NOT IN (SELECT id_municipio FROM distinct_directory WHERE id_municipio IS NOT NULL))
UNION ALL SELECT 'relationships', 'municipio_tratado', 'id_municipio',
       (SELECT count(*) FROM municipio WHERE id_municipio IS NOT NULL
          AND id_municipio NOT IN (SELECT id_municipio FROM distinct_directory WHERE id_municipio IS NOT NULL))
