SELECT strftime(window_start, '%Y%m%d_%H%M%S') AS row_key,
       {{views}} AS views, {{carts}} AS carts, {{purchases}} AS purchases,
       coalesce(sum(amount), 0) AS total_value
FROM {{windowed_events}}
GROUP BY row_key
