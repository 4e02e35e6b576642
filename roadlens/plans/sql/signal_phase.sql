-- Signal phase from the clock: whole epoch seconds (rounded down) modulo the 90 s
-- cycle; 0-44 Green, 45-84 Red, 85-89 Yellow.
WITH s AS (
    SELECT *, (epoch_us("timestamp") - ((epoch_us("timestamp") % 1000000) + 1000000) % 1000000) // 1000000 AS secs
    FROM passages
)
SELECT plate_number, timezone('UTC', "timestamp") AS "timestamp", location, vehicle_type, weight_tons, speed_kmh, speed_limit, lane, traffic_light, accident_in_lane, pedestrians_crossing, seatbelt_worn, anomaly_detected,
    CASE
        WHEN secs IS NULL THEN NULL
        WHEN ((secs % 90) + 90) % 90 < 45 THEN 'Green'
        WHEN ((secs % 90) + 90) % 90 < 85 THEN 'Red'
        ELSE 'Yellow'
    END AS signal_phase
FROM s
