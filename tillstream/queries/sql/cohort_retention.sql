WITH weeks AS (
    SELECT user_id, event_type, date_trunc('week', ts)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM {{history}} WHERE user_id <> '' AND ts IS NOT NULL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_users,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
       (20000 * active_users + cohort_users) // (2 * cohort_users) / 100 AS retention_pct
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, week_offset, cohort_users
