WITH routes AS (
    SELECT id, flow_uuid, exit_type, string_agg(node, '>' ORDER BY position) AS route
    FROM {{latest_visits}} WHERE node IS NOT NULL GROUP BY ALL
)
SELECT flow_uuid,
       row_number() OVER (PARTITION BY flow_uuid ORDER BY count(*) DESC, route)::INTEGER
           AS route_rank,
       route, count(*) AS runs, count(*) FILTER (exit_type = 'completed') AS completed
FROM routes GROUP BY flow_uuid, route
QUALIFY route_rank <= 5
