WITH runs AS {{latest_runs}}, findings(problem, uuid, id) AS (
    SELECT 'run_contact', contact_uuid, id FROM runs ANTI JOIN contacts ON uuid = contact_uuid
    UNION ALL
    SELECT 'message_contact', contact.uuid, id
    FROM messages ANTI JOIN contacts ON uuid = contact.uuid
    UNION ALL
    SELECT 'unlisted_flow', flow_uuid, id FROM runs
    WHERE flow_uuid NOT IN (SELECT uuid FROM flows WHERE listing = 'stored')
    UNION ALL
    SELECT 'undefined_flow', flow_uuid, id
        FROM runs ANTI JOIN {{last_definitions}} USING (flow_uuid)
    UNION ALL
    SELECT 'answer_off_path', node, id
    FROM {{latest_answer_entries}} ANTI JOIN {{latest_visits}} USING (id, node)
)
SELECT problem, uuid, count(DISTINCT id) AS records
FROM findings WHERE uuid IS NOT NULL GROUP BY ALL
