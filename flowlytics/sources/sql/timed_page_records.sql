-- The page records with their times, which are null unless written as the server writes them.
SELECT page_id, endpoint, position, record,
       if(regexp_full_match(COLUMNS('_on$'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z'),
          try_cast(COLUMNS('_on$') AS TIMESTAMPTZ), NULL)
FROM (
    SELECT *, record ->> 'created_on' AS created_on, record ->> 'modified_on' AS modified_on,
           record ->> 'exited_on' AS exited_on, record ->> 'sent_on' AS sent_on
    FROM {{page_records}}
)
