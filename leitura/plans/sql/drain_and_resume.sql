-- requires: event_payloads, decode_events
SELECT ano, count(*) AS linhas FROM decode_events GROUP BY ano
