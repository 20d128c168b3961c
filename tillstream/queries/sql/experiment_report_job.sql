WITH users AS (
    SELECT user_id, (count(*) FILTER (event_type = 'purchase') > 0)::INT AS bought,
           {{revenue}} AS spent
    FROM (
        FROM {{history}} WHERE user_id <> '' AND ts >= '2024-03-04' AND ts < '2024-04-01'
        QUALIFY ts >= min(ts) FILTER (event_type = 'view') OVER (PARTITION BY user_id)
    )
    GROUP BY user_id
),
variants AS (
    SELECT experiment,
           CASE WHEN digest < '80' THEN 'control' WHEN digest < 'c0' THEN 'a' ELSE 'b' END AS variant,
           count(*) AS users, count(*) FILTER (bought = 1) AS buyers,
           avg(bought) AS conversion, avg(spent) AS revenue_per_user,
           var_samp(bought) / count(*) AS buying_noise, var_samp(spent) / count(*) AS spending_noise
    FROM (
        SELECT *, sha256(experiment || ':' || user_id) AS digest
        FROM (SELECT *, unnest(['checkout', 'ranking']) AS experiment FROM users)
    )
    GROUP BY ALL
)
SELECT v.experiment, v.variant, v.users, v.buyers, v.conversion, v.revenue_per_user,
       (v.conversion - c.conversion) / nullif(sqrt(v.buying_noise + c.buying_noise), 0)
           AS conversion_z,
       (v.revenue_per_user - c.revenue_per_user)
           / nullif(sqrt(v.spending_noise + c.spending_noise), 0) AS revenue_z
FROM variants AS v
LEFT JOIN variants AS c
       ON c.experiment = v.experiment AND c.variant = 'control' AND c.variant <> v.variant
