-- Without bounds, the window holds every run.
SELECT * FROM {{run_steps}}
