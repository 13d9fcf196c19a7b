SELECT * FROM {{run_steps}}
