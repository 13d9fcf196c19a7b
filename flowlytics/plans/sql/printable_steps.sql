SELECT id, node, "order",
       regexp_replace(
           replace(
               regexp_replace(
                   coalesce(COLUMNS('^(flow_name|contact_name|label|category|value|text)$'), ''),
                   '["'';,–…⏎☭]', '', 'g'),
               chr(13) || chr(10), ''),
           '[^ -~]', ' ', 'g')
FROM {{run_steps}}
