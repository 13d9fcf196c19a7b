SELECT flow_uuid, coalesce(exit_type, 'open') AS state, count(*) AS runs,
       count(*) FILTER (responded) AS responded
FROM {{latest_runs}} GROUP BY flow_uuid, state
