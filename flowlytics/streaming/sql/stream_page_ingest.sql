WITH pages AS (
    SELECT endpoint, count(*) AS pages, count(*) FILTER (results IS NULL) AS bad_pages
    FROM {{page_results}} GROUP BY endpoint
), keyed AS (
    SELECT *, coalesce(record ->> 'id', record ->> 'uuid') AS key FROM {{page_records}}
)
SELECT endpoint, pages, bad_pages, count(key) AS records, count(record) - count(key) AS rejected,
       count(DISTINCT key) AS distinct_keys
FROM pages LEFT JOIN keyed USING (endpoint) GROUP BY ALL
