-- The contacts of the clinics that are listed in exactly one study arm.
SELECT uuid AS contact_uuid, clues, arm
FROM contacts JOIN (
    SELECT clues, min(cl_treatmentarm) AS arm
    FROM {{clean_clinics}}
    WHERE clues <> '' AND cl_treatmentarm IN ('1', '2', '3')
    GROUP BY clues HAVING count(DISTINCT cl_treatmentarm) = 1
) ON clues = fields['ext_clues']
