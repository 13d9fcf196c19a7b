WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY endpoint) AS all_records FROM {{page_records}}
)
SELECT endpoint, member.key AS record_key,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string'
            ELSE lower(member.type) END AS json_type,
       count(*) AS records, count(*) / max(all_records) AS share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM records, json_each(record) AS member
GROUP BY 1, 2, 3
