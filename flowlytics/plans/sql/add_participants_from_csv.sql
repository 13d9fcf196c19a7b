WITH cells AS (SELECT row_id::TEXT AS row_id, phone AS urn FROM roster_rows WHERE sheet = 'ages')
SELECT 'add' AS action, 'ALL' AS target, uuid AS contact_uuid,
       (row_number() OVER (ORDER BY min(row_id::BIGINT), uuid) - 1) // 100 AS batch_no
FROM {{clean_cells}} JOIN contacts ON urn = urns[1]
WHERE urn <> ''
GROUP BY uuid
