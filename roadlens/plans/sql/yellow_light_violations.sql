-- Crossed on Yellow at 30 km/h or more, not exempt.
SELECT plate_number, timezone('UTC', "timestamp") AS "timestamp", location, vehicle_type, weight_tons, speed_kmh, speed_limit, lane, traffic_light, accident_in_lane, pedestrians_crossing, seatbelt_worn, anomaly_detected,
    coalesce(
        traffic_light = 'Yellow' AND NOT isnan(speed_kmh) AND speed_kmh >= 30
        AND NOT coalesce(vehicle_type IN ('Ambulance', 'Fire Truck', 'Police'), false)
        AND NOT coalesce(accident_in_lane, false) AND NOT coalesce(pedestrians_crossing, false),
        false) AS yellow_light_violation
FROM passages
