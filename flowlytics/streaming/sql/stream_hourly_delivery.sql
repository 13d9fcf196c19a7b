SELECT channel.uuid AS channel_uuid,
       to_timestamp(floor(epoch(created_on) / 3600) * 3600) AS hour_start,
       count(*) AS outgoing, count(*) FILTER (has_failed) AS failed,
       failed / outgoing AS failure_rate
FROM {{distinct_messages}} WHERE direction = 'out'
GROUP BY channel_uuid, hour_start
