-- The flow that each name stands for: its first stored row, or else its first live one.
SELECT name, listing, uuid AS flow_uuid
FROM flows WHERE listing IN ('stored', 'live')
QUALIFY row_number() OVER (PARTITION BY name ORDER BY listing = 'live', seq) = 1
