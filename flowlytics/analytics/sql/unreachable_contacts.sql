WITH settled AS (
    SELECT *, count(*) FILTER (NOT has_failed) OVER (
        PARTITION BY contact_uuid ORDER BY created_on DESC, id DESC) = 0 AS in_streak
    FROM {{distinct_messages}}
    WHERE direction = 'out' AND contact_uuid IS NOT NULL
      AND status IN ('failed', 'errored', 'wired', 'sent', 'delivered')
)
SELECT contact_uuid, count(*) FILTER (in_streak) AS streak,
       min(created_on) FILTER (in_streak) AS failing_since,
       max(created_on) FILTER (NOT has_failed) AS last_success_on
FROM settled GROUP BY contact_uuid HAVING streak >= 3
