SELECT * EXCLUDE (group_names),
       if(concat(*COLUMNS('^rp_')) = '', NULL, '06/05/2016') AS rp_datemodified, group_names
FROM (
    SELECT row_id, urn, contact_uuid, nullif(rp_ispregnant, '') AS rp_ispregnant,
           nullif(rp_isvocal_decl, '') AS rp_isvocal_decl, nullif(rp_duedate, '') AS rp_duedate,
           nullif(rp_auxbb, '') AS rp_auxbb,
           'ALL' || if(rp_ispregnant = '1', ',PREGNANT', '')
                 || if(rp_ispuerperium = '1', ',PUERPERIUM', '') AS group_names
    FROM {{matched_roster}} WHERE sheet = 'recover'
)
