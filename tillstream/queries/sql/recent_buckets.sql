SELECT * FROM {{second_counts}} ORDER BY bucket DESC LIMIT 100
