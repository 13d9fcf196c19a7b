SELECT id, node, time,
       row_number() OVER (ORDER BY time NULLS FIRST, id, node) AS position_nulls_first,
       row_number() OVER (ORDER BY time NULLS LAST, id, node) AS position_nulls_last
FROM {{run_steps}}
