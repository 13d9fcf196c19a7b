WITH cells AS (
    UNPIVOT (SELECT * FROM {{matched_roster}} WHERE sheet = 'enrol')
    ON rp_name, rp_duedate, rp_apptdate, rp_ispregnant, rp_isaux_decl, rp_isvocal_decl,
       rp_isbeneficiary, ext_clues
    INTO NAME field_key VALUE roster_value
), last_cells AS (
    SELECT * FROM cells
    WHERE roster_value <> '' AND NOT (
        field_key IN ('rp_duedate', 'rp_apptdate')
        AND (roster_value = 'a punto' OR length(roster_value) > 10))
    QUALIFY row_number() OVER (PARTITION BY contact_uuid, field_key ORDER BY row_id DESC) = 1
)
SELECT contact_uuid, field_key, row_id, roster_value, fields[field_key] AS stored_value
FROM last_cells JOIN contacts ON uuid = contact_uuid
WHERE stored_value IS DISTINCT FROM roster_value
