-- Each message once.
SELECT *, contact.uuid AS contact_uuid,
       coalesce(status IN ('failed', 'errored'), false) AS has_failed
FROM messages
QUALIFY row_number() OVER (PARTITION BY id) = 1
