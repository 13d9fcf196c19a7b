WITH runs AS (
    SELECT * FROM flow_runs QUALIFY row_number() OVER (PARTITION BY id, modified_on) = 1
), slices AS (
    SELECT slice_no::INTEGER AS slice_no,
           TIMESTAMPTZ '2015-05-01 23:58:24.268244+00' + to_hours(24 * slice_no) AS edge,
           if(slice_no = -1, NULL, edge) AS slice_start,
           if(slice_no = 410, NULL, edge + to_hours(24)) AS slice_end
    FROM generate_series(-1, 410) AS numbers(slice_no)
)
SELECT slice_no, slice_start, slice_end, count(DISTINCT (id, modified_on)) AS versions,
       count(*) AS step_rows
FROM {{steps_of_runs}}
JOIN slices ON modified_on >= coalesce(slice_start, '-infinity')
           AND modified_on < coalesce(slice_end, 'infinity')
GROUP BY ALL
