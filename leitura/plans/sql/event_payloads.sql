-- Delivered messages with their payload text and whether it is valid UTF-8 holding one JSON object.
-- txt is NULL unless the payload is valid JSON, so later JSON functions never see malformed text.
SELECT message_id, publish_time, value, txt,
       coalesce(CASE WHEN txt IS NOT NULL THEN json_type(txt) = 'OBJECT' END, false) AS decodable
FROM (
    SELECT message_id, CAST(publish_time AS TIMESTAMP) AS publish_time, value,
           CASE WHEN json_valid(raw_txt) THEN raw_txt END AS txt
    FROM (SELECT *, try(decode(value)) AS raw_txt FROM eventos_alunos)
)
