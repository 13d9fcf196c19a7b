WITH sides AS (
    SELECT *, false AS is_new FROM contacts UNION ALL SELECT *, true FROM contacts_later
), facts AS (
    SELECT uuid, is_new, 'attribute' AS kind,
           unnest(['name', 'language', 'phone', 'blocked', 'stopped']) AS item,
           unnest([name, language, phone, blocked::TEXT, stopped::TEXT]) AS value
    FROM sides
    UNION ALL SELECT uuid, is_new, 'urn', unnest(urns), 'true' FROM sides
    UNION ALL SELECT uuid, is_new, 'group', unnest(groups).name, 'true' FROM sides
    UNION ALL
    SELECT uuid, is_new, 'field', unnest(map_keys(fields)), unnest(map_values(fields)) FROM sides
)
SELECT uuid AS contact_uuid, kind, item,
       max(value) FILTER (NOT is_new) AS old_value, max(value) FILTER (is_new) AS new_value,
       CASE WHEN uuid NOT IN (SELECT uuid FROM contacts) THEN 'created'
            WHEN uuid NOT IN (SELECT uuid FROM contacts_later) THEN 'deleted'
            ELSE 'changed' END AS outcome
FROM facts WHERE item IS NOT NULL
GROUP BY uuid, kind, item
HAVING old_value IS DISTINCT FROM new_value
