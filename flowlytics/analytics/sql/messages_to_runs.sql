SELECT message.id, message.contact_uuid, run.id AS run_id, run.flow_uuid
FROM {{distinct_messages}} AS message
LEFT JOIN {{latest_runs}} AS run
    ON run.contact_uuid = message.contact_uuid
   AND message.created_on BETWEEN run.created_on AND coalesce(run.exited_on, 'infinity')
QUALIFY row_number() OVER (PARTITION BY message.id ORDER BY run.created_on DESC, run.id DESC) = 1
