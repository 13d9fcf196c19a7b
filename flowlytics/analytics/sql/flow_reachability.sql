WITH RECURSIVE definitions AS {{last_definitions}}, exits AS (
    SELECT flow_uuid, entry, item.uuid AS node, [item.destination] AS targets
    FROM definitions, unnest(action_sets) AS sets(item)
    UNION ALL
    SELECT flow_uuid, entry, item.uuid, [rule.destination FOR rule IN item.rules]
    FROM definitions, unnest(rule_sets) AS sets(item)
), links AS (
    SELECT flow_uuid, node, unnest(targets) AS target FROM exits
), walks(flow_uuid, node, depth) AS (
    SELECT flow_uuid, node, 0 FROM exits WHERE node = entry
    UNION
    SELECT flow_uuid, target, depth + 1 FROM walks JOIN links USING (flow_uuid, node)
    WHERE depth < (SELECT count(*) FROM exits WHERE exits.flow_uuid = walks.flow_uuid)
)
SELECT flow_uuid, node, depth, count(DISTINCT id) AS runs
FROM (SELECT DISTINCT flow_uuid, node FROM exits WHERE node IS NOT NULL)
LEFT JOIN (SELECT flow_uuid, node, min(depth) AS depth
    FROM walks GROUP BY ALL) USING (flow_uuid, node)
LEFT JOIN {{latest_visits}} USING (flow_uuid, node)
GROUP BY ALL
