-- Crossed on Red above 5 km/h, not exempt (emergency vehicle, accident or pedestrians).
SELECT plate_number, timezone('UTC', "timestamp") AS "timestamp", location, vehicle_type, weight_tons, speed_kmh, speed_limit, lane, traffic_light, accident_in_lane, pedestrians_crossing, seatbelt_worn, anomaly_detected,
    coalesce(
        traffic_light = 'Red' AND NOT isnan(speed_kmh) AND speed_kmh > 5
        AND NOT coalesce(vehicle_type IN ('Ambulance', 'Fire Truck', 'Police'), false)
        AND NOT coalesce(accident_in_lane, false) AND NOT coalesce(pedestrians_crossing, false),
        false) AS crossed_on_red
FROM passages
