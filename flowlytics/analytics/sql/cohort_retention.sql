WITH cohorts AS (
    SELECT uuid AS contact_uuid,
           date_trunc('month', make_timestamp(epoch_us(created_on)) - to_hours(6))::DATE
               AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM contacts
)
SELECT cohort_month,
       date_diff('month', cohort_month, make_timestamp(epoch_us(created_on)) - to_hours(6))::INTEGER
           AS months_since,
       count(DISTINCT contact_uuid) AS active, cohort_size, active / cohort_size AS retention
FROM cohorts JOIN {{latest_runs}} USING (contact_uuid)
WHERE responded AND months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
