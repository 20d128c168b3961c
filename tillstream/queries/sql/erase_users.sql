SELECT ts::DATE AS event_date, count(*) AS rows_before, count(asked) AS erased,
       rows_before - erased AS rows_after, count(DISTINCT asked) AS erased_users
FROM {{history}}
LEFT JOIN (SELECT DISTINCT nullif(user_id, '') AS asked FROM erasure_requests) ON user_id = asked
GROUP BY event_date
