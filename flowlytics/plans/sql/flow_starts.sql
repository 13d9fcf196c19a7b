SELECT flow_uuid, uuid AS contact_uuid,
       (row_number() OVER (PARTITION BY flow_uuid ORDER BY min(request_id), uuid) - 1) // 100
           AS batch_no,
       true AS restart_participants
FROM change_requests
JOIN contacts ON urn = urns[1]
JOIN {{flows_by_name}} AS named ON named.name = target
WHERE action = 'start' AND urn <> '' AND target <> ''
GROUP BY flow_uuid, uuid
