-- The clinics with cleaned cells.
WITH cells AS (SELECT clues, cl_treatmentarm FROM clinics)
SELECT * FROM {{clean_cells}}
