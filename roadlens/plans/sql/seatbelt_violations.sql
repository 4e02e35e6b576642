-- Belts apply to every known type but Motorcycle, Bicycle and Scooter; the reading is
-- blanked where they do not, and an unworn belt of a non-emergency vehicle is an offence.
WITH b AS (
    SELECT *, vehicle_type IS NOT NULL AND vehicle_type NOT IN ('Motorcycle', 'Bicycle', 'Scooter') AS applies
    FROM passages
)
SELECT plate_number, timezone('UTC', "timestamp") AS "timestamp", location, vehicle_type, weight_tons, speed_kmh,
    speed_limit, lane, traffic_light, accident_in_lane, pedestrians_crossing,
    CASE WHEN applies THEN seatbelt_worn END AS seatbelt_worn,
    anomaly_detected,
    coalesce(applies AND NOT coalesce(vehicle_type IN ('Ambulance', 'Fire Truck', 'Police'), false)
             AND seatbelt_worn IS NOT DISTINCT FROM false, false) AS seatbelt_violation
FROM b
