SELECT *, if(concat(*COLUMNS('^(rp|ext)_')) = '', NULL, '06/05/2016') AS rp_datemodified,
       CASE WHEN ext_cl_treatmentarm IN ('1', '2', '3') THEN 'T' || ext_cl_treatmentarm END
           AS group_name
FROM (
    SELECT row_id, urn, contact_uuid, nullif(rp_name, '') AS rp_name,
           nullif(ext_clues, '') AS ext_clues, nullif(ext_folio, '') AS ext_folio,
           arm AS ext_cl_treatmentarm
    FROM {{matched_roster_with_arms}} WHERE sheet = 'arms'
)
