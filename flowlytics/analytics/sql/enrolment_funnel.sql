WITH entries AS (
    SELECT urn, contact_uuid,
           min(try_strptime(date, '%d/%m/%Y')::DATE) FILTER (
               regexp_full_match(date, '\d\d?/\d\d?/\d{4}') AND date[-4:] BETWEEN '1900' AND '2999'
           ) OVER (PARTITION BY urn) AS entered_on
    FROM {{matched_roster}} WHERE sheet = 'enrol' AND urn IS NOT NULL
)
SELECT entered_on, count(DISTINCT urn) AS phones,
       count(DISTINCT urn) FILTER (contact_uuid IS NOT NULL) AS known,
       count(DISTINCT urn) FILTER (id IS NOT NULL) AS started,
       count(DISTINCT urn) FILTER (responded) AS responded
FROM entries LEFT JOIN {{latest_runs}} USING (contact_uuid)
GROUP BY entered_on
