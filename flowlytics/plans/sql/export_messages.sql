SELECT id, broadcast, contact_uuid, contact.name AS contact_name, urn, channel.uuid AS channel_uuid,
       channel.name AS channel_name, direction, folder, status,
       replace(regexp_replace(text, '["'';,–…]', '', 'g'), chr(13) || chr(10), '') AS text,
       created_on, sent_on
FROM {{distinct_messages}}
