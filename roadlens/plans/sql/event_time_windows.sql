-- Each cleaned message with an event time, stamped with its right-closed window.
WITH objects AS (
    SELECT partition_id, "offset", body
    FROM hub_messages
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
text AS (
    SELECT partition_id, "offset",
        json_extract_string(body, '$.plate_number') AS plate_number,
        json_extract_string(body, '$.timestamp') AS ts_text,
        json_extract_string(body, '$.location') AS location,
        json_extract_string(body, '$.vehicle_type') AS vehicle_type,
        json_extract_string(body, '$.speed_kmh') AS speed_text,
        json_extract_string(body, '$.lane') AS lane_text,
        json_extract_string(body, '$.traffic_light') AS traffic_light,
        json_extract_string(body, '$.traffic_violation_ticket') AS ticket_text,
        lower(trim(json_extract_string(body, '$.crossed_on_red'))) AS red_text,
        lower(trim(json_extract_string(body, '$.yellow_light_violation'))) AS yellow_text,
        lower(trim(json_extract_string(body, '$.speed_violation'))) AS speed_flag_text,
        lower(trim(json_extract_string(body, '$.seatbelt_violation'))) AS belt_text,
        lower(trim(json_extract_string(body, '$.reckless_driving_anomaly'))) AS reckless_text
    FROM objects
),
decoded AS (
    SELECT partition_id, "offset", plate_number, location, vehicle_type, traffic_light,
        CASE WHEN regexp_matches(ts_text, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\s*$')
             THEN timezone('UTC', TRY_CAST(ts_text AS TIMESTAMPTZ)) END AS "timestamp",
        TRY_CAST(speed_text AS DOUBLE) AS speed_kmh,
        coalesce(TRY_CAST(lane_text AS INTEGER),
                 CASE WHEN TRY_CAST(lane_text AS DOUBLE) = floor(TRY_CAST(lane_text AS DOUBLE))
                      THEN TRY_CAST(TRY_CAST(lane_text AS DOUBLE) AS INTEGER) END) AS lane,
        coalesce(TRY_CAST(ticket_text AS INTEGER),
                 CASE WHEN TRY_CAST(ticket_text AS DOUBLE) = floor(TRY_CAST(ticket_text AS DOUBLE))
                      THEN TRY_CAST(TRY_CAST(ticket_text AS DOUBLE) AS INTEGER) END) AS ticket,
        red_text IN ('true', '1') AS red,
        yellow_text IN ('true', '1') AS yellow,
        speed_flag_text IN ('true', '1') AS speeding,
        belt_text IN ('true', '1') AS belt,
        reckless_text IN ('true', '1') AS reckless
    FROM text
),
cleaned AS (
    SELECT * FROM decoded
    WHERE speed_kmh >= 0 AND speed_kmh < 300 AND NOT isnan(speed_kmh)
        AND location IS NOT NULL AND vehicle_type IS NOT NULL AND lane IS NOT NULL AND traffic_light IS NOT NULL
)
SELECT partition_id, "offset", location, "timestamp",
    make_timestamp(((epoch_us("timestamp") + 299999999) // 300000000) * 300000000) - INTERVAL 5 MINUTE AS window_start,
    make_timestamp(((epoch_us("timestamp") + 299999999) // 300000000) * 300000000) AS window_end
FROM cleaned
WHERE "timestamp" IS NOT NULL
