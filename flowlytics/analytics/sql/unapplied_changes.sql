WITH deciding AS (
    SELECT *, coalesce(list_contains([member.name FOR member IN groups], target), false) AS is_member
    FROM change_requests
    LEFT JOIN contacts_later ON if(action = 'set', list_contains(urns, urn), urns[1] = urn)
    WHERE urn <> '' AND target <> ''
      AND (action IN ('add', 'remove') OR action = 'set' AND new_value <> '')
    QUALIFY row_number() OVER (
        PARTITION BY uuid, if(uuid IS NULL, urn, ''), action = 'set', target ORDER BY request_id DESC
    ) = 1
)
SELECT request_id, uuid AS contact_uuid, urn, action, target, new_value,
       if(action = 'set', fields[target], NULL) AS found_value,
       CASE WHEN uuid IS NULL THEN 'no_contact'
            WHEN action = 'set' AND found_value IS DISTINCT FROM new_value THEN 'field_differs'
            WHEN action = 'add' AND NOT is_member THEN 'not_added'
            WHEN action = 'remove' AND is_member THEN 'not_removed' END AS problem
FROM deciding WHERE problem IS NOT NULL
