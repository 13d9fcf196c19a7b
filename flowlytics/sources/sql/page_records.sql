-- The objects in the results of the readable pages.
SELECT page_id, endpoint, fetched_at, (ordinal - 1)::INTEGER AS position, record
FROM {{page_results}}, unnest(results) WITH ORDINALITY AS elements(record, ordinal)
WHERE json_type(record) = 'OBJECT'
