WITH per_clinic AS (
    SELECT arm, count(DISTINCT contact_uuid) AS people, count(*) AS n,
           count(*) FILTER (responded) AS r
    FROM {{study_contacts}} JOIN {{latest_runs}} USING (contact_uuid)
    GROUP BY arm, clues
), rated AS (
    SELECT *, sum(r) OVER (PARTITION BY arm) / sum(n) OVER (PARTITION BY arm) AS p FROM per_clinic
)
SELECT arm, count(*) AS clinics, sum(people)::BIGINT AS contacts, sum(n)::BIGINT AS runs,
       p AS response_rate,
       sqrt(sum((r - p * n) ** 2) * count(*) / nullif(count(*) - 1, 0)) / sum(n) AS std_error
FROM rated GROUP BY arm, p
