WITH cells(uuid, column_name, cell) AS (
    SELECT uuid,
           unnest(['uuid', 'name', 'language', 'phone', 'blocked', 'stopped', 'created_on',
                   'modified_on']),
           unnest([uuid, name, language, phone, blocked::TEXT, stopped::TEXT,
                   strftime(make_timestamp(epoch_us(created_on)), '%Y-%m-%dT%H:%M:%S.%fZ'),
                   strftime(make_timestamp(epoch_us(modified_on)), '%Y-%m-%dT%H:%M:%S.%fZ')])
    FROM contacts
    UNION ALL
    SELECT uuid, 'urns_' || (ordinal - 1), urn
    FROM contacts, unnest(urns) WITH ORDINALITY AS listed(urn, ordinal)
    UNION ALL
    SELECT uuid, 'groups_' || (ordinal - 1) || unnest(['_uuid', '_name']),
           unnest([member.uuid, member.name])
    FROM contacts, unnest(groups) WITH ORDINALITY AS listed(member, ordinal)
    UNION ALL
    SELECT uuid, 'fields_' || unnest(map_keys(fields)), unnest(map_values(fields)) FROM contacts
)
SELECT * FROM cells WHERE cell <> '' AND length(column_name) <= 32
