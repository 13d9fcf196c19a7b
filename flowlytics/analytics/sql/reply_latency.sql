WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY contact_uuid ORDER BY created_on, id) AS place
    FROM {{distinct_messages}} WHERE contact_uuid IS NOT NULL
)
SELECT reply.id, reply.contact_uuid, prompt.id AS prompt_id,
       (epoch_us(reply.created_on) - epoch_us(prompt.created_on)) / 1e6 AS latency_seconds,
       CASE WHEN prompt.id IS NOT NULL
            THEN reply.place = min(reply.place) OVER (PARTITION BY prompt.id) END AS first_reply
FROM (SELECT * FROM placed WHERE direction = 'in') AS reply
ASOF LEFT JOIN (SELECT * FROM placed WHERE direction = 'out' AND NOT has_failed) AS prompt
    ON reply.contact_uuid = prompt.contact_uuid AND reply.place > prompt.place
