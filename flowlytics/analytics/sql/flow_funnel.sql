WITH runs AS (
    SELECT *, count(*) OVER (PARTITION BY flow_uuid) AS flow_runs FROM {{latest_runs}}
)
SELECT flow_uuid, visit.node, count(DISTINCT id) AS reached,
       reached / max(flow_runs) AS reach_share,
       count(DISTINCT id) FILTER (
           path[-1].node = visit.node AND exit_type IN ('expired', 'interrupted')
       ) AS abandoned,
       abandoned / reached AS abandon_rate
FROM runs, unnest(path) AS visits(visit)
WHERE visit.node IS NOT NULL
GROUP BY flow_uuid, visit.node
