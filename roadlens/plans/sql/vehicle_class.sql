-- Emergency vehicles by exact type.
SELECT plate_number, timezone('UTC', "timestamp") AS "timestamp", location, vehicle_type, weight_tons, speed_kmh, speed_limit, lane, traffic_light, accident_in_lane, pedestrians_crossing, seatbelt_worn, anomaly_detected,
    coalesce(vehicle_type IN ('Ambulance', 'Fire Truck', 'Police'), false) AS is_emergency
FROM passages
