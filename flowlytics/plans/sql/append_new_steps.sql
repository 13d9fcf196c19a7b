WITH history AS (
    WITH runs AS (
        SELECT * FROM flow_runs WHERE modified_on < '2016-05-01 00:00:00+00'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_on DESC) = 1
    )
    SELECT * FROM {{steps_of_runs}}
), mark AS (
    SELECT max(time) FROM history
), candidates AS (
    WITH runs AS (
        SELECT * FROM flow_runs WHERE coalesce(modified_on >= (FROM mark), true)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_on DESC) = 1
    )
    SELECT * FROM {{steps_of_runs}}
)
SELECT *, false AS appended FROM history
UNION ALL
SELECT *, true FROM candidates WHERE (FROM mark) IS NULL OR time > (FROM mark)
