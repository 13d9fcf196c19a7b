SELECT report_date,
       (SELECT count(*) FROM field_reports WHERE fecha = strftime(report_date, '%d/%m/%Y'))
           AS field_rows,
       (SELECT count(*) FROM {{incomplete_contacts}}
        WHERE contact_created_on > report_date || 'T06:00:00.000Z'
          AND contact_created_on < (report_date + 1) || 'T06:00:00.000Z') AS missing_rows
FROM (SELECT make_date(2016, 5, day) AS report_date FROM generate_series(1, 31) AS days(day))
