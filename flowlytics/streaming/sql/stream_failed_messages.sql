SELECT contact_uuid, phone, count(*) AS failures, min(failure.created_on) AS first_failed_on,
       max(failure.created_on) AS last_failed_on,
       last(id ORDER BY failure.created_on, id) AS last_message_id
FROM {{failed_messages}} AS failure JOIN contacts ON uuid = contact_uuid
GROUP BY contact_uuid, phone
