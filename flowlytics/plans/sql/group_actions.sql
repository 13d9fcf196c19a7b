SELECT group_name, contact_uuid, action,
       (row_number() OVER (PARTITION BY group_name, action ORDER BY request_id, contact_uuid) - 1)
           // 100 AS batch_no
FROM {{deciding_group_requests}}
