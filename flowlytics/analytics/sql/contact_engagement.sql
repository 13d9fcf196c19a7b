WITH activity AS (
    SELECT contact_uuid, responded, exit_type FROM {{latest_runs}}
    UNION ALL BY NAME
    SELECT contact_uuid, direction, has_failed, created_on AS written_on FROM {{distinct_messages}}
)
SELECT uuid AS contact_uuid, count(responded) AS runs,
       count(*) FILTER (responded) AS responded_runs,
       count(*) FILTER (exit_type = 'completed') AS completed_runs,
       count(*) FILTER (direction = 'in') AS messages_in,
       count(*) FILTER (direction = 'out') AS messages_out,
       count(*) FILTER (direction = 'out' AND has_failed) AS messages_failed,
       max(written_on) FILTER (direction = 'in') AS last_reply_on
FROM contacts LEFT JOIN activity ON uuid = contact_uuid
GROUP BY uuid
