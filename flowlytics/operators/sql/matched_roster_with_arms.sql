-- Every matched roster row, once per arm of its clinic.
SELECT roster.*, nullif(cl_treatmentarm, '') AS arm
FROM {{matched_roster}} AS roster
LEFT JOIN (SELECT DISTINCT clues, cl_treatmentarm FROM {{clean_clinics}} WHERE clues <> '')
    ON clues = ext_clues
