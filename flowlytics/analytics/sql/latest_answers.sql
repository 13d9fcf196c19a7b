SELECT contact_uuid, label, id AS run_id, value, category, time AS answered_on,
       lag(category) OVER in_order AS previous_category,
       count(*) OVER (PARTITION BY contact_uuid, label) AS answers
FROM {{latest_answer_entries}} WHERE contact_uuid IS NOT NULL
WINDOW in_order AS (PARTITION BY contact_uuid, label ORDER BY time NULLS FIRST, id)
QUALIFY row_number() OVER in_order = answers
