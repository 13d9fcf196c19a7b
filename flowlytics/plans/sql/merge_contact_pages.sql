WITH versions AS (
    SELECT uuid, name, phone, urns[1] AS first_urn, len(groups) AS group_count, modified_on,
           NULL AS page_id, NULL AS position
    FROM contacts
    UNION ALL
    SELECT record ->> 'uuid' AS uuid, record ->> 'name', record ->> 'phone', record ->> '$.urns[0]',
           json_array_length(record, '$.groups'), modified_on, page_id, position
    FROM {{timed_page_records}}
    WHERE endpoint = 'contacts' AND uuid IS NOT NULL AND modified_on IS NOT NULL
)
SELECT uuid, name, phone, first_urn, coalesce(group_count, 0)::INTEGER AS group_count, modified_on,
       CASE WHEN page_id IS NULL THEN 'kept'
            WHEN uuid IN (SELECT uuid FROM contacts) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY uuid ORDER BY modified_on DESC, page_id DESC NULLS LAST, position DESC
) = 1
