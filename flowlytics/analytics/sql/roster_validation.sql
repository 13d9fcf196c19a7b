WITH typed AS (
    SELECT *, replace(coalesce(phone, ''), ' ', '') AS digits,
           regexp_full_match(digits, '[0-9]{10}') AS has_ten
    FROM roster_rows WHERE sheet IN ('enrol', 'arms', 'recover')
), counted AS (
    SELECT *, (SELECT count(*) FROM contacts WHERE contacts.phone = '+52' || digits) AS holders,
           min(row_id) OVER (PARTITION BY sheet, digits) AS first_row
    FROM typed
), findings AS (
    SELECT row_id, unnest([
        CASE WHEN digits = '' THEN 'no_phone' END,
        CASE WHEN digits <> '' AND NOT has_ten THEN 'bad_phone' END,
        CASE WHEN has_ten AND holders = 0 THEN 'unknown_contact' END,
        CASE WHEN has_ten AND holders > 1 THEN 'shared_phone' END,
        CASE WHEN has_ten AND first_row < row_id THEN 'repeated_phone' END,
        CASE WHEN ext_clues <> '' AND ext_clues NOT IN (SELECT clues FROM {{clean_clinics}})
             THEN 'unknown_clinic' END,
        CASE WHEN NOT list_has_all(['', '0', '1'], [rp_ispregnant, rp_isaux_decl, rp_isvocal_decl,
                                                    rp_isbeneficiary, rp_ispuerperium, rp_auxbb])
             THEN 'bad_flag' END
    ]) AS problem, sheet
    FROM counted
)
SELECT * FROM findings WHERE problem IS NOT NULL
