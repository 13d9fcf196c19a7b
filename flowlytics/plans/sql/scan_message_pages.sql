SELECT try_cast(record ->> 'id' AS BIGINT) AS id,
       CASE WHEN json_type(record, '$.broadcast') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'broadcast' AS BIGINT) END AS broadcast,
       record ->> '$.contact.uuid' AS contact_uuid, record ->> '$.contact.name' AS contact_name,
       record ->> 'urn' AS urn,
       record ->> '$.channel.uuid' AS channel_uuid, record ->> '$.channel.name' AS channel_name,
       record ->> 'direction' AS direction, record ->> 'folder' AS folder,
       record ->> 'status' AS status, record ->> 'text' AS text, created_on, sent_on
FROM {{timed_page_records}}
WHERE endpoint = 'messages' AND json_type(record, '$.id') IN ('BIGINT', 'UBIGINT')
  AND json_type(record, '$.contact') = 'OBJECT' AND direction IS NOT NULL AND created_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, position DESC) = 1
