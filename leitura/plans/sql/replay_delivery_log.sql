-- requires: event_payloads
SELECT min(arrival_time) AS inicio, max(arrival_time) AS fim, count(*) AS entregas, CAST(ceil(count(*) / 25) AS BIGINT) AS lotes,
       count(*) FILTER (WHERE decodable) AS linhas, count(*) FILTER (WHERE NOT decodable) AS quarentena
FROM (
    SELECT arrival_time, decodable, sum(starts) OVER (ORDER BY arrival_time, delivery_id ROWS UNBOUNDED PRECEDING) AS run
    FROM (
        SELECT CAST(d.arrival_time AS TIMESTAMP) AS arrival_time, d.delivery_id, m.decodable,
               coalesce(CAST(epoch_us(d.arrival_time) - epoch_us(lag(d.arrival_time) OVER (ORDER BY d.arrival_time, d.delivery_id)) > 15000000 AS INTEGER), 1) AS starts
        FROM entregas_eventos d
        JOIN (SELECT message_id, bool_or(decodable) AS decodable FROM event_payloads GROUP BY message_id) m ON m.message_id = d.message_id
    )
)
GROUP BY run
