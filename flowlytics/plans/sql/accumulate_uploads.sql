WITH uploads AS (
    SELECT row_id,
           list_position(['enrol', 'arms', 'recover', 'migrate', 'ages'], sheet) AS upload_no
    FROM roster_rows
)
SELECT * FROM {{uploaded_requests}}
