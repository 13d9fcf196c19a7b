SELECT record ->> 'uuid' AS uuid, record ->> 'name' AS name, record ->> 'query' AS query,
       CASE WHEN json_type(record, '$.count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'count' AS BIGINT) END AS count
FROM {{page_records}}
WHERE endpoint = 'groups' AND uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY page_id DESC, position DESC) = 1
