-- Every roster row with its urn, once per contact that has its phone.
SELECT typed.*, contacts.uuid AS contact_uuid
FROM (SELECT *, 'tel:+52' || nullif(replace(phone, ' ', ''), '') AS urn FROM roster_rows) AS typed
LEFT JOIN contacts ON urn = 'tel:' || contacts.phone
