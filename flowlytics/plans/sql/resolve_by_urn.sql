SELECT request_id, coalesce(uuid, '') AS contact_uuid, coalesce(urn, '') AS urn,
       coalesce(action, '') AS action, coalesce(target, '') AS target
FROM change_requests LEFT JOIN contacts ON urn = nullif(urns[1], '')
