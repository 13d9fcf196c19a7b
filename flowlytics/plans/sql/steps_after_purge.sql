-- What purge_step_log reports. The enclosing statement defines "logged", the steps of all versions.
WITH marked AS (
    SELECT make_timestamp(epoch_us(modified_on))::DATE AS modified_date,
           modified_on = max(modified_on) OVER (PARTITION BY id) AS is_latest,
           coalesce(contact_uuid IN (
               SELECT uuid FROM contacts EXCEPT SELECT uuid FROM contacts_later
           ), false) AS is_deleted
    FROM logged
)
SELECT modified_date, count(*) FILTER (is_deleted) AS steps_erased,
       count(*) FILTER (is_latest AND NOT is_deleted) AS steps_left
FROM marked GROUP BY ALL
