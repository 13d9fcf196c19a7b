-- Every page with its results, which are null if it is unreadable.
SELECT page_id, endpoint, fetched_at,
       CASE WHEN json_type(document, '$.results') = 'ARRAY'
            THEN json_extract(document, '$.results[*]') END AS results
FROM (SELECT *, if(json_valid(body), body, 'null') AS document FROM api_pages)
