SELECT here.flow_uuid, here.node AS from_node, there.node AS to_node, count(*) AS moves,
       count(DISTINCT here.id) AS runs,
       count(*) / sum(count(*)) OVER (PARTITION BY here.flow_uuid, here.node) AS share,
       avg(epoch_us(there.time) - epoch_us(here.time)) FILTER (there.time >= here.time) / 1e6
           AS mean_seconds
FROM {{latest_visits}} AS here
JOIN {{latest_visits}} AS there ON there.id = here.id AND there.position = here.position + 1
WHERE here.node IS NOT NULL AND there.node IS NOT NULL
GROUP BY here.flow_uuid, here.node, there.node
