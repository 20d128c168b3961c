WITH views AS (
    SELECT user_session, product_id, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM shop_events WHERE event_type = 'view' AND user_session <> '' AND product_id <> ''
    GROUP BY user_session, product_id
), pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM views AS a JOIN views AS b ON a.user_session = b.user_session AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.sessions, b.sessions HAVING count(*) >= 2
)
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id
                           ORDER BY similarity DESC, other_product_id))::INT AS place,
       other_product_id, shared_sessions, similarity
FROM pairs QUALIFY place <= 5
