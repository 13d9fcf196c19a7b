SELECT 'records' AS measure, 'flow_runs' AS subject, count(*) AS n FROM flow_runs
UNION ALL SELECT 'records', 'messages', count(*) FROM messages
UNION ALL SELECT 'records', 'contacts', count(*) FROM contacts
UNION ALL SELECT 'to_update', coalesce(date, ''), count(*)
FROM roster_rows WHERE sheet = 'enrol' GROUP BY 2
UNION ALL SELECT 'group_members', group_name, count(*) FROM {{stored_memberships}} GROUP BY 2
