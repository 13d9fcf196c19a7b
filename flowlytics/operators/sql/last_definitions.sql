-- The definition of each flow that was fetched last.
SELECT flow.metadata.uuid AS flow_uuid, flow.entry, flow.action_sets, flow.rule_sets
FROM flow_definitions, unnest(flows) WITH ORDINALITY AS defined(flow, position)
WHERE flow.metadata.uuid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flow.metadata.uuid ORDER BY fetch_no DESC, position DESC
) = 1
