-- The groups that each contact is in.
SELECT DISTINCT contacts.uuid AS contact_uuid, member.name AS group_name
FROM contacts, unnest(groups) AS listed(member)
WHERE member.name IS NOT NULL
