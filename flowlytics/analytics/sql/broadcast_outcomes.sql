WITH replies AS (
    SELECT prompt_id, min(latency_seconds) AS seconds
    FROM {{reply_latency}} WHERE latency_seconds <= 24 * 3600 GROUP BY prompt_id
)
SELECT broadcast, min(created_on) AS started_on, count(*) AS messages,
       count(*) FILTER (has_failed) AS failed, count(seconds) AS answered,
       avg(seconds) AS mean_seconds
FROM {{distinct_messages}} LEFT JOIN replies ON prompt_id = id
WHERE direction = 'out' AND broadcast IS NOT NULL
GROUP BY broadcast
