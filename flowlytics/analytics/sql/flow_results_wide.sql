SELECT id, contact_uuid, created_on, exit_type,
       "values"['acepta'].value AS acepta_value, "values"['acepta'].category AS acepta_category,
       "values"['operador'].value AS operador_value,
       "values"['operador'].category AS operador_category,
       "values"['trato'].value AS trato_value, "values"['trato'].category AS trato_category,
       "values"['comentario'].value AS comentario_value,
       "values"['comentario'].category AS comentario_category
FROM {{latest_runs}}
WHERE flow_uuid = (
    SELECT arg_min(uuid, seq) FROM flows WHERE name = 'incentivesCollect5' AND listing = 'stored'
)
