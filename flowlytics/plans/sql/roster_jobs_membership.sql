WITH actions(contact_uuid, group_name, action, turn) AS (
    SELECT contact_uuid, unnest(string_split(group_names, ',')), 'add', 1 FROM {{enrol_roster}}
    UNION ALL
    SELECT contact_uuid, group_name, 'add', 2 FROM {{assign_arms}}
    UNION ALL
    SELECT contact_uuid, unnest(string_split(group_names, ',')), 'add', 3 FROM {{recover_contacts}}
    UNION ALL
    SELECT contact_uuid, target, action, 4 FROM {{migrate_cohort}} WHERE action <> 'start'
), last_actions AS (
    SELECT contact_uuid, group_name, arg_max(action, turn) AS action
    FROM actions WHERE contact_uuid IS NOT NULL AND group_name <> '' GROUP BY ALL
)
SELECT contact_uuid, group_name, action
FROM last_actions LEFT JOIN {{stored_memberships}} AS held USING (contact_uuid, group_name)
WHERE (held.group_name IS NULL) = (action = 'add')
