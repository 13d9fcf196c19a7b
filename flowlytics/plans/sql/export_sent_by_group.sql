WITH sent AS (
    SELECT * FROM {{export_messages}}
    WHERE direction = 'out' AND status IN ('sent', 'delivered')
      AND created_on >= '2016-01-01 00:00:00+00'
)
SELECT group_name, members.contact_uuid, phone, sent.* EXCLUDE (contact_uuid, contact_name)
FROM {{stored_memberships}} AS members
JOIN contacts ON uuid = members.contact_uuid
LEFT JOIN sent ON sent.contact_uuid = members.contact_uuid
