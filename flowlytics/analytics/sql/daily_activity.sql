WITH events AS (
    SELECT *, (make_timestamp(epoch_us(created_on)) - to_hours(6))::DATE AS local_day
    FROM (
        SELECT 'contact' AS kind, created_on FROM contacts
        UNION ALL BY NAME
        SELECT 'run' AS kind, created_on FROM {{latest_runs}}
        UNION ALL BY NAME
        SELECT created_on, direction, has_failed, contact_uuid FROM {{distinct_messages}}
    )
)
SELECT local_day, count(*) FILTER (kind = 'contact') AS new_contacts,
       count(*) FILTER (kind = 'run') AS runs_started,
       count(*) FILTER (direction = 'in') AS messages_in,
       count(*) FILTER (direction = 'out') AS messages_out,
       count(*) FILTER (direction = 'out' AND has_failed) AS messages_failed,
       (SELECT count(DISTINCT contact_uuid) FROM events AS week
        WHERE week.direction = 'in'
          AND week.local_day BETWEEN events.local_day - 6 AND events.local_day) AS active_7d
FROM events GROUP BY local_day
