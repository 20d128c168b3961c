SELECT * FROM {{csv_records}} WHERE NOT is_blank
