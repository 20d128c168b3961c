WITH buyers AS (
    SELECT user_id, (DATE '2024-04-01' - max(ts)::DATE)::INT AS recency_days, count(*) AS purchases,
           coalesce(sum(amount::VARCHAR::DECIMAL(34, 18)), 0) AS exact_spend
    FROM {{history}} WHERE event_type = 'purchase' AND user_id <> '' AND ts < TIMESTAMP '2024-04-01'
    GROUP BY user_id
)
SELECT user_id, recency_days, purchases, exact_spend::VARCHAR::DOUBLE AS spend,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY exact_spend) - 1) // count(*) OVER ())::INT AS spend_score,
       concat(recency_score, frequency_score, spend_score) AS segment
FROM buyers
