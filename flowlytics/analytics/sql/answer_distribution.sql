SELECT flow_uuid, label, category, count(*) AS answers, count(DISTINCT contact_uuid) AS contacts,
       count(*) / sum(count(*)) OVER (PARTITION BY flow_uuid, label) AS share
FROM {{latest_answer_entries}} GROUP BY flow_uuid, label, category
