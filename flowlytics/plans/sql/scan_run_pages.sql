SELECT page_id, position, try_cast(record ->> 'id' AS BIGINT) AS id,
       record ->> '$.flow.uuid' AS flow_uuid, record ->> '$.contact.uuid' AS contact_uuid,
       if(json_type(record, '$.responded') = 'BOOLEAN', (record ->> 'responded') = 'true', NULL)
           AS responded,
       created_on, modified_on, record ->> 'exit_type' AS exit_type,
       coalesce(json_array_length(record, '$.path'), 0)::INTEGER AS visits,
       coalesce(len(json_keys(record, '$.values')), 0)::INTEGER AS answers
FROM {{timed_page_records}}
WHERE endpoint = 'runs' AND json_type(record, '$.id') IN ('BIGINT', 'UBIGINT') AND id IS NOT NULL
