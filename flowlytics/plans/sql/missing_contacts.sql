SELECT phone, '06/05/2016' AS date, fields_rp_apptdate, fields_rp_duedate, fields_rp_isaux_decl,
       fields_rp_isbeneficiary, fields_rp_ispregnant, fields_rp_isvocal_decl, fields_rp_name,
       contact
FROM {{incomplete_contacts}}
WHERE contact_created_on > '2016-05-06T06:00:00.000Z'
  AND contact_created_on < '2016-05-07T06:00:00.000Z'
