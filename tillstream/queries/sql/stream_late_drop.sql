SELECT window_start, window_end, event_type, count(*) AS event_count, sum(amount) AS total_value,
       avg(amount) AS avg_price
FROM (
    SELECT *, max(ts) OVER (ORDER BY floor(epoch(appended_at) / 1800)
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM {{windowed_events}}
)
WHERE latest IS NULL OR window_end > latest - INTERVAL 10 SECOND
GROUP BY ALL
