-- requires: event_payloads
-- Typed records of the decodable payloads; scores and weights may be JSON numbers or decimal numerals in strings.
SELECT message_id, publish_time,
       CASE WHEN json_type(txt, '$.ano') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(txt, '$.ano') AS BIGINT) END AS ano,
       json_extract_string(txt, '$.id_municipio') AS id_municipio,
       json_extract_string(txt, '$.id_escola') AS id_escola,
       json_extract_string(txt, '$.id_aluno') AS id_aluno,
       json_extract_string(txt, '$.serie') AS serie,
       json_extract_string(txt, '$.rede') AS rede,
       json_extract_string(txt, '$.presenca') AS presenca,
       json_extract_string(txt, '$.preenchimento_caderno') AS preenchimento_caderno,
       json_extract_string(txt, '$.alfabetizado') AS alfabetizado,
       CASE WHEN json_type(txt, '$.proficiencia') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(txt, '$.proficiencia') AS DOUBLE)
            WHEN json_type(txt, '$.proficiencia') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(txt, '$.proficiencia'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(json_extract_string(txt, '$.proficiencia') AS DOUBLE) END AS proficiencia,
       CASE WHEN json_type(txt, '$.peso_aluno') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(txt, '$.peso_aluno') AS DOUBLE)
            WHEN json_type(txt, '$.peso_aluno') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(txt, '$.peso_aluno'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(json_extract_string(txt, '$.peso_aluno') AS DOUBLE) END AS peso_aluno,
       json_extract_string(txt, '$.ts_submissao') AS ts_submissao
FROM event_payloads
WHERE decodable
