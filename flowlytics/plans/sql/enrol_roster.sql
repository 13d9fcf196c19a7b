SELECT * EXCLUDE (date) FROM {{enrolment_by_day}} WHERE date = '06/05/2016'
