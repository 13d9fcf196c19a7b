-- The cleaned processed contacts who have a phone but lack a due date or appointment date.
WITH cells AS (SELECT * FROM processed_contacts)
SELECT * FROM {{clean_cells}} WHERE '0' IN (has_duedate, has_apptdate) AND phone <> ''
