WITH pending AS (
    SELECT row_id, urn, unnest(string_split(group_names, ',')) AS group_name
    FROM {{stream_enrolment}} WHERE contact_uuid IS NULL
    UNION ALL
    SELECT row_id, urn, group_name FROM {{assign_arms}} WHERE contact_uuid IS NULL
)
SELECT group_name, uuid AS contact_uuid, min(row_id) AS row_id,
       (row_number() OVER (PARTITION BY group_name ORDER BY min(row_id), uuid) - 1) // 100 AS batch_no
FROM pending JOIN contacts_later ON urn = 'tel:' || phone
WHERE group_name <> ''
GROUP BY group_name, uuid
