SELECT id, flow_uuid, flow.name AS flow_name, contact_uuid, created_on, exit_type,
       path[-1].node AS last_node
FROM {{latest_runs}} WHERE NOT responded
