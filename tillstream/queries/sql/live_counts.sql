SELECT * FROM {{second_counts}}
