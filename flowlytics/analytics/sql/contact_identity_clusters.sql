WITH RECURSIVE addresses AS (
    SELECT uuid, nullif(unnest(urns), '') AS address FROM contacts
    UNION
    SELECT uuid, 'tel:' || nullif(phone, '') FROM contacts
), links AS (
    SELECT DISTINCT one.uuid, other.uuid AS neighbour
    FROM addresses AS one JOIN addresses AS other USING (address)
), reached(uuid, origin) AS (
    SELECT uuid, uuid FROM contacts
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (uuid)
)
SELECT uuid, min(origin) AS cluster_uuid, count(*) AS cluster_size FROM reached GROUP BY uuid
