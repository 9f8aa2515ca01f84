-- Each distinct feed line with its status and, if accepted, its main fields.
WITH lines AS (
    SELECT DISTINCT line_id, CASE WHEN json_valid(payload) THEN payload END AS body FROM event_feed
),
classified AS (
    SELECT
        *,
        body ->> '$.event_date' AS day,
        CASE
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN regexp_full_match(day, '[0-9]{8}') AND year(try_strptime(day, '%Y%m%d')) > 0 THEN 'accepted'
            ELSE 'bad_date'
        END AS status
    FROM lines
),
accepted AS (
    SELECT
        line_id,
        try_strptime(day, '%Y%m%d')::DATE AS event_dt,
        (body ->> '$.event_timestamp')::BIGINT AS event_timestamp,
        body ->> '$.event_name' AS event_name,
        (body ->> '$.user_pseudo_id') || '-' || (
            list_filter(json_extract(body, '$.event_params[*]'), lambda p: (p ->> '$.key') = 'ga_session_id')[1]
            ->> '$.value.int_value'
        )::BIGINT AS session_id,
        body ->> '$.traffic_source.source' AS source,
        (body ->> '$.ecommerce.purchase_revenue')::DOUBLE AS purchase_revenue,
        coalesce(json_array_length(body, '$.items'), 0)::INT AS item_count
    FROM classified
    WHERE status = 'accepted'
)
SELECT line_id, status, accepted.* EXCLUDE (line_id)
FROM classified
LEFT JOIN accepted USING (line_id)
