WITH runs AS (
    SELECT id, responded, scanned.created_on, scanned.modified_on, exited_on, exit_type,
           unnest(from_json(record, '{
               "flow": {"uuid": "TEXT", "name": "TEXT"},
               "contact": {"uuid": "TEXT", "name": "TEXT"},
               "path": [{"node": "TEXT", "time": "TIMESTAMPTZ"}],
               "values": "MAP(TEXT, STRUCT(node TEXT, time TIMESTAMPTZ, value TEXT, category TEXT))"
           }'))
    FROM {{scan_run_pages}} AS scanned JOIN {{timed_page_records}} USING (page_id, position)
    WHERE scanned.modified_on IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY scanned.modified_on DESC, page_id DESC, position DESC
    ) = 1
)
SELECT * FROM {{steps_of_runs}}
