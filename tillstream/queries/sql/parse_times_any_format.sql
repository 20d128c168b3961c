SELECT * FROM {{time_readings}}
