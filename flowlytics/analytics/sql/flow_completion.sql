SELECT flow_uuid, last(flow.name ORDER BY modified_on, id) AS flow_name, count(*) AS runs,
       count(DISTINCT contact_uuid) AS contacts, count(*) FILTER (responded) AS responded,
       count(*) FILTER (exit_type = 'completed') AS completed,
       count(*) FILTER (exit_type = 'interrupted') AS interrupted,
       count(*) FILTER (exit_type = 'expired') AS expired,
       count(*) FILTER (exit_type IS NULL) AS still_open,
       completed / runs AS completion_rate,
       median(epoch_us(exited_on) - epoch_us(created_on)) FILTER (exit_type = 'completed') / 1e6
           AS median_seconds
FROM {{latest_runs}} GROUP BY flow_uuid
