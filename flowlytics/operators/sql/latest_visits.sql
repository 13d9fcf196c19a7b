-- One row per stored path position of each run's latest version.
SELECT id, flow_uuid, exit_type, position, visit.node, visit.time
FROM {{latest_runs}}, unnest(path) WITH ORDINALITY AS visits(visit, position)
