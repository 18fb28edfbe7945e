-- requires: event_payloads, decode_events
SELECT count(*) AS linhas,
       count(DISTINCT message_id) AS mensagens,
       count(DISTINCT message_id) FILTER (WHERE NOT decodable) AS malformadas,
       (SELECT count(*) FROM (SELECT DISTINCT id_aluno, ano FROM decode_events)) AS registros,
       round((count(*) / count(DISTINCT message_id)) * 100.0) / 100.0 + 0.0 AS fator_reentrega
FROM event_payloads
