SELECT 'runs' AS dataset, count(*) AS row_count FROM {{run_steps}}
UNION ALL SELECT 'flows', count(*) FROM flows WHERE listing = 'live'
UNION ALL SELECT 'messages', count(DISTINCT id) FROM messages
UNION ALL SELECT 'inbox', count(DISTINCT id) FROM messages WHERE folder = 'inbox'
UNION ALL SELECT 'failed_messages', count(*) FROM {{failed_messages}}
UNION ALL SELECT 'contacts', count(*) FROM contacts
