SELECT * FROM {{export_messages}} WHERE folder = 'inbox'
