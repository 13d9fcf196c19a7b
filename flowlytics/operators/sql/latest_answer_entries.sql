-- One row per answer of each run's latest version.
SELECT id, flow_uuid, contact_uuid, created_on, entry.key AS label, unnest(entry.value)
FROM {{latest_runs}}, unnest(map_entries("values")) AS entries(entry)
