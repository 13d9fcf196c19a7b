SELECT steps.*, step_time, run_time
FROM {{run_steps}} AS steps JOIN {{step_durations}} AS timed
  ON steps.id = timed.id AND steps.node IS NOT DISTINCT FROM timed.node
