WITH live AS (
    SELECT * FROM flows WHERE listing = 'live'
), cells(seq, column_name, cell) AS (
    SELECT seq, unnest(['uuid', 'name', 'archived', 'expires', 'created_on']),
           unnest([uuid, name, archived::TEXT, expires::TEXT,
                   strftime(make_timestamp(epoch_us(created_on)), '%Y-%m-%dT%H:%M:%S.%fZ')])
    FROM live
    UNION ALL
    SELECT seq, 'labels_' || (ordinal - 1) || unnest(['_uuid', '_name']),
           unnest([tag.uuid, tag.name])
    FROM live, unnest(labels) WITH ORDINALITY AS listed(tag, ordinal)
)
SELECT * FROM cells WHERE cell <> ''
