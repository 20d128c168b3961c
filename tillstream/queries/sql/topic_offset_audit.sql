SELECT partition_id, count(*) AS messages, count(*) / sum(count(*)) OVER () AS message_share,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(gap), 0)::BIGINT AS lost_offsets, count(*) FILTER (gap > 0) AS gaps,
       coalesce(max(gap), 0) AS largest_gap, count(*) FILTER (NOT decodable) AS undecodable,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (
    SELECT *,
           msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1 AS gap
    FROM {{decoded_messages}}
)
GROUP BY partition_id
