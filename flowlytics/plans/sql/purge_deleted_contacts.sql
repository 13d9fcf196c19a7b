WITH deleted AS (FROM contacts ANTI JOIN contacts_later USING (uuid)),
freed AS (
    SELECT unnest(urns) AS urn FROM deleted
    EXCEPT SELECT unnest(urns) FROM contacts_later
), marked AS (
    SELECT 'flow_runs' AS dataset,
           if(contact.uuid IN (SELECT uuid FROM deleted), contact.uuid, NULL) AS subject
    FROM flow_runs
    UNION ALL
    SELECT 'messages', if(contact.uuid IN (SELECT uuid FROM deleted), contact.uuid, NULL)
    FROM messages
    UNION ALL
    SELECT 'change_requests', if(urn <> '' AND urn IN (FROM freed), urn, NULL) FROM change_requests
)
SELECT dataset, subject, 'erased' AS outcome, count(*) AS row_count
FROM marked WHERE subject IS NOT NULL GROUP BY ALL
UNION ALL
SELECT name, NULL, 'kept', (SELECT count(*) FROM marked WHERE dataset = name AND subject IS NULL)
FROM unnest(['flow_runs', 'messages', 'change_requests']) AS purged(name)
