WITH versions AS (
    SELECT id, modified_on, exit_type, coalesce(len(path), 0)::INTEGER AS visits, count(*) AS copies
    FROM flow_runs GROUP BY ALL
)
SELECT id, modified_on, (row_number() OVER run)::INTEGER AS version_no,
       lead(modified_on) OVER run AS valid_to, copies, exit_type, visits,
       visits - lag(visits, 1, 0) OVER run AS new_visits
FROM versions
WINDOW run AS (PARTITION BY id ORDER BY modified_on)
