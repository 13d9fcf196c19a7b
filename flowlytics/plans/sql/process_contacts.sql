WITH dates AS (
    SELECT *, fields['rp_duedate'] AS has_duedate, fields['rp_apptdate'] AS has_apptdate
    FROM contacts
)
SELECT uuid AS contact, phone,
       strftime(make_timestamp(epoch_us(created_on)), '%Y-%m-%dT%H:%M:%S.%gZ')
           AS contact_created_on,
       if(regexp_full_match(COLUMNS('^has_'), '\d\d?/\d\d?/\d{4}')
          AND year(try_strptime(COLUMNS('^has_'), '%d/%m/%Y')) BETWEEN 1900 AND 2999, '1', '0'),
       fields['rp_name'] AS fields_rp_name,
       fields['rp_isbeneficiary'] AS fields_rp_isbeneficiary,
       fields['rp_ispregnant'] AS fields_rp_ispregnant,
       fields['rp_isaux_decl'] AS fields_rp_isaux_decl,
       fields['rp_isvocal_decl'] AS fields_rp_isvocal_decl,
       fields['rp_duedate'] AS fields_rp_duedate,
       fields['rp_apptdate'] AS fields_rp_apptdate
FROM dates
