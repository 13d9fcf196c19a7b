WITH cells AS (
    SELECT row_id, unnest(['date', 'rp_duedate', 'rp_apptdate']) AS column_name,
           unnest([date, rp_duedate, rp_apptdate]) AS cell
    FROM roster_rows
)
SELECT *,
       CASE WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4}')
                 AND cell[-4:] BETWEEN '1900' AND '2999'
            THEN try_strptime(cell, '%d/%m/%Y')::DATE END AS parsed,
       strftime(parsed, '%d-%m-%Y') AS dashed,
       (parsed || ' 06:00:00+00')::TIMESTAMPTZ AS day_start,
       day_start + to_hours(24) AS day_end
FROM cells WHERE cell <> ''
