WITH last_runs AS (
    SELECT * FROM {{latest_runs}} WHERE flow_uuid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY flow_uuid, contact_uuid ORDER BY created_on DESC, id DESC
    ) = 1
)
SELECT flow_uuid, contact_uuid, id AS run_id,
       (row_number() OVER (PARTITION BY flow_uuid ORDER BY contact_uuid) - 1) // 100 AS batch_no
FROM last_runs JOIN contacts ON uuid = contact_uuid
WHERE NOT responded AND exit_type = 'expired' AND NOT blocked AND NOT stopped
