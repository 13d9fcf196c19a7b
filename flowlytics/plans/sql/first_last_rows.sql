WITH placed AS (
    SELECT uuid, phone, row_number() OVER (ORDER BY modified_on DESC, uuid) AS place,
           greatest(count(*) OVER () - 5, 0) AS before_last
    FROM contacts
)
SELECT 'first' AS side, place::INTEGER AS position, uuid, phone FROM placed WHERE place <= 5
UNION ALL
SELECT 'last', (place - before_last)::INTEGER, uuid, phone FROM placed WHERE place > before_last
