-- The last addition or removal asked for each contact and group.
SELECT uuid AS contact_uuid, target AS group_name, action, request_id
FROM change_requests JOIN contacts ON urn = urns[1]
WHERE action IN ('add', 'remove') AND urn <> '' AND target <> ''
QUALIFY row_number() OVER (PARTITION BY uuid, target ORDER BY request_id DESC) = 1
