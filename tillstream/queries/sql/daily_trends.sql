WITH days AS (
    SELECT ts::DATE AS event_date,
           {{views}} AS views, {{carts}} AS carts, {{purchases}} AS purchases,
           count(DISTINCT nullif(user_id, '')) AS active_users, {{revenue}} AS revenue
    FROM {{history}} WHERE ts IS NOT NULL GROUP BY event_date
)
SELECT *,
       (SELECT sum(revenue) FROM days WHERE today.event_date - event_date BETWEEN 0 AND 6) AS revenue_7d,
       purchases / (SELECT nullif(purchases, 0) FROM days WHERE today.event_date - event_date = 7)
           AS purchases_vs_last_week
FROM days AS today
