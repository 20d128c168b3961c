-- The UTC time that event_time names, or null.
CASE WHEN regexp_full_match(
         event_time,
         '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d (UTC|GMT|[+-]((0\d|1[0-7]):[0-5]\d|18:00))'
     ) AND event_time[:4] <> '0000'
THEN try_cast(event_time[:19] AS TIMESTAMP) - to_minutes(coalesce(
         try_cast(event_time[21:23] AS INT) * 60 + try_cast(event_time[21] || event_time[25:26] AS INT),
         0))
END
