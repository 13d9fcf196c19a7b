-- The state of each request under the usual retry rule. The enclosing statement defines "queue",
-- "responses" and "clock (now)".
WITH tried AS (
    SELECT request_id, count(*) AS attempts, bool_or(status BETWEEN 200 AND 299) AS succeeded,
           max(answered_on) AS last_on,
           last(status ORDER BY answered_on, status NULLS FIRST) AS last_status
    FROM (SELECT DISTINCT * FROM responses) GROUP BY ALL
), judged AS (
    SELECT *, last_on + to_seconds(30 * 2 ** attempts) AS next_on,
           CASE WHEN succeeded THEN 'delivered'
                WHEN last_status // 100 = 4 AND last_status NOT IN (401, 408, 429) THEN 'rejected'
                WHEN attempts >= 5 THEN 'given_up' END AS closed_as
    FROM queue LEFT JOIN tried USING (request_id)
)
SELECT request_id, upload_no, action, place, target, coalesce(attempts, 0) AS attempts, last_status,
       CASE WHEN closed_as IS NULL THEN next_on END AS retry_on,
       CASE WHEN closed_as IS NOT NULL THEN closed_as
            WHEN next_on > (SELECT now FROM clock) THEN 'waiting'
            WHEN EXISTS (
                FROM judged earlier
                WHERE earlier.closed_as IS NULL AND earlier.target = this.target
                  AND replace(earlier.action, 'remove', 'add') = replace(this.action, 'remove', 'add')
                  AND list_has_any(earlier.recipients, this.recipients)
                  AND (earlier.upload_no, earlier.place) < (this.upload_no, this.place)
            ) THEN 'held'
            ELSE 'due' END AS state
FROM judged this
