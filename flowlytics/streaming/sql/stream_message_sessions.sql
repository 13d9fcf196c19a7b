WITH gaps AS (
    SELECT *, epoch_us(created_on) - lag(epoch_us(created_on)) OVER (
        PARTITION BY contact_uuid ORDER BY created_on, id) AS silence
    FROM {{distinct_messages}} WHERE contact_uuid IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (silence > 1800e6) OVER (
        PARTITION BY contact_uuid ORDER BY created_on, id) AS session
    FROM gaps
)
SELECT contact_uuid, min(created_on) AS session_start, max(created_on) AS session_end,
       count(*) AS messages, count(*) FILTER (direction = 'in') AS incoming
FROM numbered GROUP BY contact_uuid, session
