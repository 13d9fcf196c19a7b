SELECT urn, CASE action WHEN 'set' THEN 'field' WHEN 'start' THEN 'flow' ELSE 'group' END AS kind,
       target, request_id, action, new_value, count(*) OVER (
           PARTITION BY urn, kind, target
       ) AS requests
FROM change_requests
WHERE urn <> '' AND target <> ''
  AND (action IN ('add', 'remove', 'start') OR (action = 'set' AND new_value <> ''))
QUALIFY request_id = max(request_id) OVER (PARTITION BY urn, kind, target)
