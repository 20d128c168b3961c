WITH archived AS (
    SELECT ts, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
    FROM {{history}} WHERE ts IS NOT NULL
), delivered AS (
    SELECT event_timestamp AS ts, e.* EXCLUDE (event_time)
    FROM backfill_events AS e JOIN {{time_readings}} USING (event_time)
    WHERE event_timestamp IS NOT NULL
)
SELECT ts::DATE AS event_date, count(*) FILTER (kind = 'archived') AS rows_before,
       count(*) FILTER (kind = 'offered') AS offered, count(*) FILTER (kind = 'inserted') AS inserted,
       rows_before + inserted AS rows_after
FROM (
    SELECT ts, 'archived' AS kind FROM archived
    UNION ALL SELECT ts, 'offered' FROM delivered
    UNION ALL SELECT ts, 'inserted' FROM (SELECT * FROM delivered EXCEPT SELECT * FROM archived)
)
GROUP BY event_date
