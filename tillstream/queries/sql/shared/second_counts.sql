SELECT date_trunc('second', appended_at) AS bucket,
       {{views}} AS views, {{carts}} AS carts, {{purchases}} AS purchases
FROM {{json_events}}
GROUP BY bucket
