-- What the later contacts show of the single requests in "sent", which the enclosing statement
-- defines.
WITH holders AS (
    SELECT true AS is_field, unnest(urns) AS recipient, uuid, fields, groups FROM contacts_later
    UNION ALL SELECT false, uuid, uuid, fields, groups FROM contacts_later
), checked AS (
    SELECT upload_no, action, recipient, target AS item, uuid, is_field,
           NOT superseded AND NOT (is_field AND target = 'rp_datemodified') AS counts,
           counts AND CASE action
               WHEN 'set' THEN fields[target] IS DISTINCT FROM value
               ELSE coalesce(list_contains([one.name FOR one IN groups], target), false)
                    <> (action = 'add')
           END AS fails
    FROM (SELECT *, action = 'set' AS is_field FROM sent)
    LEFT JOIN holders USING (is_field, recipient)
)
SELECT upload_no, action, recipient, if(is_field, NULL, item) AS target,
       CASE WHEN NOT bool_or(counts) THEN 'superseded'
            WHEN count(uuid) = 0 THEN 'no_contact'
            WHEN action = 'start' THEN 'sent'
            WHEN bool_or(fails) THEN 'failed'
            ELSE 'applied' END AS state,
       string_agg(DISTINCT item, ',' ORDER BY item)
           FILTER (fails AND is_field AND uuid IS NOT NULL) AS failed_fields
FROM checked GROUP BY upload_no, action, recipient, target
