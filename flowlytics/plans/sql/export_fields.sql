SELECT key, coalesce(label, '') AS label, value_type FROM contact_fields
