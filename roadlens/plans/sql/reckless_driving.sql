-- Exactly 120 or 300 km/h, with no exemption.
SELECT plate_number, timezone('UTC', "timestamp") AS "timestamp", location, vehicle_type, weight_tons, speed_kmh, speed_limit, lane, traffic_light, accident_in_lane, pedestrians_crossing, seatbelt_worn, anomaly_detected,
    coalesce(NOT isnan(speed_kmh) AND speed_kmh IN (120, 300), false) AS reckless_driving_anomaly
FROM passages
