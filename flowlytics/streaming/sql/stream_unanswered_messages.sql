SELECT id, contact_uuid, created_on, created_on + to_hours(24) AS deadline
FROM {{distinct_messages}} AS prompt
WHERE direction = 'out' AND status = 'delivered' AND contact_uuid IS NOT NULL
  AND deadline < (SELECT max(created_on) FROM messages)
  AND NOT EXISTS (
      SELECT 1 FROM messages AS reply
      WHERE reply.direction = 'in' AND reply.contact.uuid = prompt.contact_uuid
        AND reply.created_on > prompt.created_on
        AND reply.created_on <= prompt.created_on + to_hours(24))
