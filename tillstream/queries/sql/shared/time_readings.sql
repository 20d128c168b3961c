-- Every time text of the late delivery with its format and instant.
WITH parts AS (
    SELECT event_time, count(*) AS row_count, {{event_instant}} AS zoned,
           regexp_extract(
               event_time,
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                   || '(?:Z|([+-])(\d\d):([0-5]\d))?$',
               ['clock', 'sign', 'hours', 'minutes']) AS iso
    FROM backfill_events GROUP BY event_time
), readings AS (
    SELECT event_time, row_count, zoned,
           try_cast(iso.clock AS TIMESTAMP) - to_minutes(coalesce(
               try_cast(iso.sign || iso.hours AS INT) * 60 + try_cast(iso.sign || iso.minutes AS INT),
               0)) AS iso_time,
           CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d')
                THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS plain,
           CASE WHEN regexp_full_match(event_time, '\d\d/\d\d/\d{4} \d\d:\d\d:[0-5]\d')
                THEN try_strptime(event_time, '%d/%m/%Y %H:%M:%S') END AS day_first,
           CASE WHEN regexp_full_match(event_time, '\d{10}')
                THEN make_timestamp(try_cast(event_time AS BIGINT) * 1000000) END AS since_1970
    FROM parts
)
SELECT event_time,
       CASE WHEN zoned IS NOT NULL THEN 'zoned' WHEN iso_time IS NOT NULL THEN 'iso'
            WHEN plain IS NOT NULL THEN 'plain' WHEN day_first IS NOT NULL THEN 'day_first'
            WHEN since_1970 IS NOT NULL THEN 'epoch' ELSE 'unreadable' END AS time_format,
       coalesce(zoned, iso_time, plain, day_first, since_1970) AS event_timestamp, row_count
FROM readings
