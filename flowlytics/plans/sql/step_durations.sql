SELECT id, node, "order", time,
       (lead(epoch_us(time)) OVER (run ORDER BY "order") - epoch_us(time)) / 1e6 AS step_time,
       (max(epoch_us(time)) OVER run - min(epoch_us(time)) OVER run) / 1e6 AS run_time
FROM {{run_steps}}
WINDOW run AS (PARTITION BY id)
