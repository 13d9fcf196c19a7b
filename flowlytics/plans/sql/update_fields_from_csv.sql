WITH cells AS (SELECT row_id::TEXT AS row_id, phone, age FROM roster_rows WHERE sheet = 'ages')
SELECT row_id::BIGINT AS row_id, phone AS urn, age AS rp_age,
       to_json({'urns': [phone], 'fields': {'rp_age': age}})::TEXT AS payload
FROM {{clean_cells}} WHERE phone <> '' AND age <> ''
