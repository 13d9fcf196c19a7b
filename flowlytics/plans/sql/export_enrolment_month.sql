WITH runs AS (
    SELECT * FROM flow_runs
    WHERE modified_on >= '2016-05-01 00:00:00+00' AND modified_on < '2016-06-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_on DESC) = 1
)
SELECT * FROM {{steps_of_runs}}
