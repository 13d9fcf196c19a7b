SELECT contact_uuid, group_name, held.group_name IS NULL AS is_new
FROM {{stored_memberships}} AS held
FULL JOIN {{deciding_group_requests}} USING (contact_uuid, group_name)
WHERE action IS DISTINCT FROM 'remove'
