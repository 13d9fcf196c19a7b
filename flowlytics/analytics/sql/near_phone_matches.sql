WITH numbers AS (
    SELECT uuid AS contact_uuid, phone[4:] AS contact_number FROM contacts WHERE phone LIKE '+52%'
), unresolved AS (
    SELECT row_id, replace(phone, ' ', '') AS typed_number FROM roster_rows
    WHERE sheet IN ('enrol', 'arms', 'recover') AND regexp_full_match(typed_number, '[0-9]{9,11}')
      AND typed_number NOT IN (SELECT contact_number FROM numbers)
)
SELECT row_id, contact_uuid, typed_number, contact_number
FROM unresolved JOIN numbers ON levenshtein(typed_number, contact_number) = 1
