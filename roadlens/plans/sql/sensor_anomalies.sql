-- Impossible speeds (below 0, 200 and above, NaN) and lanes other than 1-3; the
-- sensor's own flag is kept where it sent one.
WITH a AS (
    SELECT *,
        coalesce(isnan(speed_kmh) OR speed_kmh < 0 OR speed_kmh >= 200, false) AS bad_speed,
        coalesce(lane IS NOT NULL AND lane NOT IN (1, 2, 3), false) AS bad_lane
    FROM passages
)
SELECT plate_number, timezone('UTC', "timestamp") AS "timestamp", location, vehicle_type, weight_tons, speed_kmh,
    speed_limit, lane, traffic_light, accident_in_lane, pedestrians_crossing, seatbelt_worn,
    coalesce(anomaly_detected, bad_speed OR bad_lane) AS anomaly_detected,
    bad_speed AS anomaly_speed, bad_lane AS anomaly_lane
FROM a
