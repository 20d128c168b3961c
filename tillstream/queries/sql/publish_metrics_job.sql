SELECT window_start, window_end, event_type, count(*) AS event_count, sum(amount) AS total_value,
       avg(amount) AS avg_price,
       json_object('window_start', strftime(window_start, '%Y-%m-%dT%H:%M:%S.000Z'),
                   'event_type', event_type)::VARCHAR AS msg_key
FROM {{windowed_events}} GROUP BY window_start, window_end, event_type
