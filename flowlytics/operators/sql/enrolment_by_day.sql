-- What each row of the enrolment roster leads to, with its day of entry.
WITH patches AS (
    SELECT date, row_id, urn, contact_uuid, nullif(rp_name, '') AS rp_name,
           if(rp_duedate IN ('', 'a punto') OR length(rp_duedate) > 10, NULL, rp_duedate)
               AS rp_duedate,
           nullif(rp_ispregnant, '') AS rp_ispregnant,
           nullif(rp_isaux_decl, '') AS rp_isaux_decl,
           nullif(rp_isvocal_decl, '') AS rp_isvocal_decl,
           nullif(rp_isbeneficiary, '') AS rp_isbeneficiary,
           if(rp_apptdate IN ('', 'a punto') OR length(rp_apptdate) > 10, NULL, rp_apptdate)
               AS rp_apptdate,
           nullif(ext_clues, '') AS ext_clues, arm AS ext_cl_treatmentarm
    FROM {{matched_roster_with_arms}} WHERE sheet = 'enrol'
)
SELECT *, if(concat(*COLUMNS('^(rp|ext)_')) = '', NULL, date) AS rp_datemodified,
       concat_ws(',',
           CASE WHEN rp_ispregnant = '1' THEN 'PREGNANT' END,
           CASE WHEN rp_ispregnant = '1' AND rp_isbeneficiary = '0' AND rp_isaux_decl = '0'
                     AND rp_isvocal_decl = '0' THEN 'spillovers' END,
           CASE WHEN ext_cl_treatmentarm IN ('1', '2') THEN 'NOT3' END,
           CASE WHEN ext_cl_treatmentarm IN ('1', '2', '3') THEN 'T' || ext_cl_treatmentarm END
       ) AS group_names
FROM patches
