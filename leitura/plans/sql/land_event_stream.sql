-- requires: event_payloads, decode_events
SELECT ano, false AS quarentena, count(*) AS linhas FROM decode_events GROUP BY ano
UNION ALL
SELECT CAST(NULL AS BIGINT), true, count(*) FROM event_payloads WHERE NOT decodable
