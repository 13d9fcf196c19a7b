WITH runs AS {{latest_runs}}
SELECT * FROM {{steps_of_runs}}
