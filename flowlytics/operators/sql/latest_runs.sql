-- Each run's latest version, once.
SELECT *, flow.uuid AS flow_uuid, contact.uuid AS contact_uuid
FROM flow_runs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_on DESC) = 1
