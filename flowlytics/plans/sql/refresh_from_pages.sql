WITH landed_runs AS (
    SELECT page_id, position, id, responded, scanned.created_on, scanned.modified_on, exited_on,
           exit_type, unnest(from_json(record, '{
               "flow": {"uuid": "TEXT", "name": "TEXT"},
               "contact": {"uuid": "TEXT", "name": "TEXT"},
               "path": [{"node": "TEXT", "time": "TIMESTAMPTZ"}],
               "values": "MAP(TEXT, STRUCT(node TEXT, time TIMESTAMPTZ, value TEXT, category TEXT))"
           }'))
    FROM {{scan_run_pages}} AS scanned JOIN {{timed_page_records}} USING (page_id, position)
    WHERE scanned.modified_on IS NOT NULL
), runs AS (
    SELECT * EXCLUDE (position) FROM (FROM flow_runs UNION ALL BY NAME FROM landed_runs)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY modified_on DESC, page_id DESC NULLS LAST, position DESC
    ) = 1
), last_messages AS (
    FROM (
        SELECT id, contact.uuid AS contact_uuid, folder, status, NULL AS page_id, NULL AS position
        FROM messages
        UNION ALL
        SELECT try_cast(record ->> 'id' AS BIGINT) AS id, record ->> '$.contact.uuid',
               record ->> 'folder', record ->> 'status', page_id, position
        FROM {{timed_page_records}}
        WHERE endpoint = 'messages' AND json_type(record, '$.id') IN ('BIGINT', 'UBIGINT')
          AND id IS NOT NULL AND created_on IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC NULLS LAST, position DESC) = 1
), last_contacts AS (
    FROM (
        SELECT uuid, [member.name FOR member IN groups] AS names, modified_on,
               NULL AS page_id, NULL AS position
        FROM contacts
        UNION ALL
        SELECT record ->> 'uuid' AS uuid, record ->> '$.groups[*].name', modified_on, page_id, position
        FROM {{timed_page_records}}
        WHERE endpoint = 'contacts' AND uuid IS NOT NULL AND modified_on IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY uuid ORDER BY modified_on DESC, page_id DESC NULLS LAST, position DESC
    ) = 1
), monitored AS (
    SELECT uuid FROM last_contacts
    WHERE list_has_any(names, ['PUERPERIUM', 'PREGNANT', 'ALTOPD', 'Muerte', 'AUXVO',
                               'SE-T Pregnancy', 'SE-T Baby', 'SE-C Pregnancy', 'SE-C Baby'])
)
SELECT 'runs' AS dataset, id::TEXT AS record_key, page_id, contact_uuid, runs.exit_type AS state,
       count(*) AS row_count
FROM {{steps_of_runs}} JOIN runs USING (id) GROUP BY ALL
UNION ALL
SELECT dataset, id::TEXT, page_id, contact_uuid, status, 1
FROM last_messages, unnest(['messages', 'inbox', 'failed_messages']) AS datasets(dataset)
WHERE dataset = 'messages' OR dataset = 'inbox' AND folder = 'inbox'
   OR dataset = 'failed_messages' AND status IN ('failed', 'errored')
      AND contact_uuid IN (FROM monitored)
UNION ALL
SELECT 'contacts', uuid, page_id, uuid, NULL, 1 FROM last_contacts
