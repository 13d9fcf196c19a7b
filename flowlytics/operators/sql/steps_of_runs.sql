-- The steps of the distinct run versions in "runs", which the enclosing statement defines.
WITH visits AS (
    SELECT id, modified_on, flow.uuid AS flow_uuid, visit.node, visit.time,
           lead(visit.node, 2) OVER (PARTITION BY id, modified_on ORDER BY position) AS two_later
    FROM runs, unnest(path) WITH ORDINALITY AS visits(visit, position)
), nodes AS (
    SELECT id, modified_on, flow_uuid, node, min(time) AS first_visit,
           count(*) FILTER (node = two_later) AS returns
    FROM visits WHERE node IS NOT NULL GROUP BY ALL
), answers AS (
    SELECT id, modified_on, entry.value.node, entry.key AS label, entry.value AS answer
    FROM runs, unnest(map_entries("values")) WITH ORDINALITY AS entries(entry, position)
    QUALIFY row_number() OVER (
        PARTITION BY id, modified_on, entry.value.node ORDER BY position DESC
    ) = 1
), steps AS (
    SELECT id, modified_on, node, answer.time, 'values' AS origin, label, answer.category,
           coalesce(answer.value, '') AS value, NULL AS type, NULL AS text, returns AS mistakes
    FROM nodes JOIN answers USING (id, modified_on, node)
    UNION ALL
    SELECT id, modified_on, node, first_visit, 'steps', '0', NULL, '', type, text, 0
    FROM nodes
    ANTI JOIN answers USING (id, modified_on, node)
    SEMI JOIN {{last_definitions}} USING (flow_uuid)
    LEFT JOIN {{flow_nodes}} USING (flow_uuid, node)
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY id, modified_on ORDER BY time NULLS LAST, node
    ) AS place
    FROM steps
)
SELECT id, flow.uuid AS flow_uuid, flow.name AS flow_name, contact.uuid AS contact_uuid,
       contact.name AS contact_name, responded, created_on, modified_on, exited_on, exit_type,
       node, time, origin, label, category, value, type, text,
       mistakes::INTEGER AS mistakes, place::INTEGER AS "order"
FROM runs LEFT JOIN numbered USING (id, modified_on)
