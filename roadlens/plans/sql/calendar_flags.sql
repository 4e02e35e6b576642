-- Local weekend (Friday, Saturday) and working-day evening rush hour (16-20 local),
-- in Africa/Cairo time with daylight saving; a null time gives false for both.
WITH l AS (SELECT *, timezone('Africa/Cairo', "timestamp") AS local_time FROM passages)
SELECT plate_number, timezone('UTC', "timestamp") AS "timestamp", location, vehicle_type, weight_tons, speed_kmh, speed_limit, lane, traffic_light, accident_in_lane, pedestrians_crossing, seatbelt_worn, anomaly_detected,
    coalesce(isodow(local_time) IN (5, 6), false) AS is_weekend,
    coalesce(isodow(local_time) NOT IN (5, 6) AND hour(local_time) >= 16 AND hour(local_time) < 20, false) AS is_rush_hour
FROM l
