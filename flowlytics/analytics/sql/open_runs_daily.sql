WITH mornings AS (
    SELECT day::DATE AS local_day, (local_day || ' 06:00:00+00')::TIMESTAMPTZ AS morning
    FROM generate_series(DATE '2016-01-01', DATE '2016-06-30', INTERVAL 1 DAY) AS days(day)
)
SELECT flow_uuid, local_day, count(*) AS open_runs
FROM {{latest_runs}}
JOIN mornings ON created_on <= morning AND morning < coalesce(exited_on, 'infinity')
GROUP BY ALL
