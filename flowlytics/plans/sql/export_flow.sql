SELECT * FROM {{run_steps}}
WHERE flow_uuid = (
    SELECT arg_min(uuid, seq) FROM flows WHERE name = 'incentivesCollect5' AND listing = 'stored'
)
