WITH nodes AS (
    SELECT flow_uuid, action_set.uuid AS node, action_set.actions[1].type AS type,
           action_set.actions[1].msg AS msg, if(json_valid(msg), msg, 'null') AS document
    FROM {{last_definitions}}, unnest(action_sets) WITH ORDINALITY AS sets(action_set, position)
    WHERE action_set.uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flow_uuid, action_set.uuid ORDER BY position) = 1
)
SELECT flow_uuid, node, type,
       if(json_type(document, '$.spa') = 'VARCHAR', document ->> '$.spa', msg) AS text
FROM nodes
