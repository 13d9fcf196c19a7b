-- What the rosters ask for, if each row goes into the upload that "uploads (row_id, upload_no)"
-- names. The enclosing statement defines that table.
WITH enrolled AS (FROM {{enrol_roster}}),
assigned AS (FROM {{assign_arms}}),
recovered AS (SELECT * RENAME (rp_auxbb AS "rp_auxBB") FROM {{recover_contacts}}),
aged AS (FROM {{update_fields_from_csv}}),
filled AS (
    SELECT row_id, urn, target, value
    FROM (FROM enrolled UNION ALL BY NAME FROM assigned
          UNION ALL BY NAME FROM recovered UNION ALL BY NAME FROM aged)
    UNPIVOT (value FOR target IN (COLUMNS('^(rp|ext)_')))
    WHERE urn IS NOT NULL
), joined AS (
    SELECT row_id, contact_uuid, unnest(string_split(group_names, ',')) AS target FROM enrolled
    UNION ALL SELECT row_id, contact_uuid, group_name FROM assigned
    UNION ALL SELECT row_id, contact_uuid, unnest(string_split(group_names, ',')) FROM recovered
), asked AS (
    SELECT upload_no, 'set' AS action, urn AS recipient, target,
           last(value ORDER BY row_id, value) AS value
    FROM filled JOIN uploads USING (row_id) GROUP BY ALL
    UNION
    SELECT upload_no, 'add', contact_uuid, target, NULL
    FROM joined JOIN uploads USING (row_id) WHERE contact_uuid IS NOT NULL AND target <> ''
    UNION
    SELECT (SELECT max(upload_no) FROM uploads JOIN roster_rows USING (row_id)
            WHERE sheet = 'migrate'), action, contact_uuid, target, NULL
    FROM {{migrate_cohort}}
)
SELECT *, upload_no < max(upload_no) OVER (
    PARTITION BY recipient, target, replace(action, 'remove', 'add')
) AS superseded
FROM asked
