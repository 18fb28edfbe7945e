-- requires: event_payloads, decode_events
-- Each year of a table under the target size is one file.
SELECT ano, count(*) AS linhas, CAST(1 AS BIGINT) AS arquivos FROM decode_events GROUP BY ano
