WITH reports AS (
    SELECT trim(COLUMNS(*), ' ') FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM field_reports)
), counted AS (
    SELECT clues, se_hizo, problemas_senal,
           if(regexp_full_match(COLUMNS('^num_'), '\d{1,6}'), COLUMNS('^num_'), '0')::BIGINT
    FROM reports WHERE clues <> ''
)
SELECT clues, count(*) AS sessions, count(*) FILTER (se_hizo = '1') AS held,
       count(*) FILTER (problemas_senal = '1') AS signal_problems,
       sum(num_asistentes)::BIGINT AS attendance, sum(num_altas)::BIGINT AS signups,
       sum(num_celulares)::BIGINT AS phones_delivered,
       signups / nullif(attendance, 0) AS signup_rate,
       (SELECT count(*) FROM contacts WHERE fields['ext_clues'] = clues) AS enrolled
FROM counted GROUP BY clues
