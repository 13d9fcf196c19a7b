WITH routed AS (
    SELECT 'undelivered' AS extract_name, id FROM messages
    WHERE direction = 'out' AND status IN ('failed', 'errored')
    UNION SELECT 'drive', id FROM messages
    WHERE created_on >= TIMESTAMPTZ '2016-05-06 06:00:00+00'
      AND created_on < TIMESTAMPTZ '2016-05-07 06:00:00+00'
    UNION SELECT 'yes', id FROM messages WHERE folder = 'flows' AND text IN ('si', 'Si', 'sí', 'SI')
    UNION SELECT 'recent_in', id FROM messages
    WHERE direction = 'in' AND created_on >= TIMESTAMPTZ '2016-01-01 00:00:00+00'
)
SELECT * FROM routed JOIN {{export_messages}} USING (id)
