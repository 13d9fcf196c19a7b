WITH cohort AS (
    SELECT uuid AS contact_uuid,
           (row_number() OVER (ORDER BY min(row_id), uuid) - 1) // 100 AS batch_no
    FROM roster_rows
    JOIN contacts ON contacts.phone = '+' || nullif(replace(roster_rows.phone, ' ', ''), '')
    WHERE sheet = 'migrate' GROUP BY uuid
), actions AS (
    SELECT unnest(['add', 'remove', 'remove', 'remove', 'start']) AS action,
           unnest(['T3', 'NOT3', 'T2', 'T1',
                   (SELECT flow_uuid FROM {{flows_by_name}}
                   WHERE name = 'incentivesCollect5')]) AS target,
           contact_uuid, batch_no
    FROM cohort
)
SELECT * FROM actions WHERE target IS NOT NULL
