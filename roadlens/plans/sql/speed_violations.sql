-- Above the posted limit (80 when missing) and below 200 km/h, not an emergency vehicle.
SELECT plate_number, timezone('UTC', "timestamp") AS "timestamp", location, vehicle_type, weight_tons, speed_kmh, speed_limit, lane, traffic_light, accident_in_lane, pedestrians_crossing, seatbelt_worn, anomaly_detected,
    coalesce(
        NOT isnan(speed_kmh) AND speed_kmh > coalesce(speed_limit, 80) AND speed_kmh < 200
        AND NOT coalesce(vehicle_type IN ('Ambulance', 'Fire Truck', 'Police'), false),
        false) AS speed_violation
FROM passages
