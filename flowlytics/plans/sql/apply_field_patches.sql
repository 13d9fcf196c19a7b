WITH cells AS (
    SELECT uuid AS contact_uuid, NULL AS new_urn, unnest(map_keys(fields)) AS field_key,
           unnest(map_values(fields)) AS field_value, NULL AS request_id
    FROM contacts
    UNION ALL
    SELECT uuid, if(uuid IS NULL, urn, NULL), target, new_value, request_id
    FROM change_requests LEFT JOIN (SELECT uuid, unnest(urns) AS urn FROM contacts) USING (urn)
    WHERE action = 'set' AND urn <> '' AND target <> '' AND new_value <> ''
)
SELECT contact_uuid, new_urn, field_key, field_value, request_id IS NOT NULL AS patched
FROM cells WHERE field_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY contact_uuid, new_urn, field_key ORDER BY request_id DESC NULLS LAST
) = 1
