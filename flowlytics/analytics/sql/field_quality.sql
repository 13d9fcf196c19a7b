WITH cells AS (
    SELECT unnest(map_keys(fields)) AS key, nullif(unnest(map_values(fields)), '') AS value
    FROM contacts
)
SELECT key AS field_key, value_type, count(value) AS filled,
       count(DISTINCT value) AS distinct_values,
       filled / nullif((SELECT count(*) FROM contacts), 0) AS fill_rate,
       count(value) FILTER (CASE value_type
           WHEN 'numeric' THEN NOT regexp_full_match(value, '-?\d+(\.\d+)?')
           WHEN 'datetime' THEN NOT regexp_full_match(value, '\d\d?/\d\d?/\d{4}')
               OR coalesce(year(try_strptime(value, '%d/%m/%Y')), 0) NOT BETWEEN 1900 AND 2999
       END) AS invalid
FROM cells FULL JOIN contact_fields USING (key)
GROUP BY key, value_type
