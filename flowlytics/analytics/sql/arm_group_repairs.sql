WITH options AS (
    SELECT contact_uuid, arm, unnest(['T1', 'T2', 'T3', 'NOT3']) AS group_name
    FROM {{study_contacts}}
)
SELECT contact_uuid, group_name, if(held.group_name IS NULL, 'add', 'remove') AS action, arm
FROM options LEFT JOIN {{stored_memberships}} AS held USING (contact_uuid, group_name)
WHERE (held.group_name IS NULL) = (group_name = 'T' || arm OR (group_name = 'NOT3' AND arm <> '3'))
