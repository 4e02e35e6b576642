-- Plates ticketed at two or more intersections on one Africa/Cairo local day, from the
-- judged and cleaned passages; unread (null or empty) plates are left out.
WITH judged AS (
    SELECT *,
        coalesce(vehicle_type IN ('Ambulance', 'Fire Truck', 'Police'), false) AS emergency,
        coalesce(vehicle_type IN ('Ambulance', 'Fire Truck', 'Police'), false)
            OR coalesce(accident_in_lane, false) OR coalesce(pedestrians_crossing, false) AS exempt,
        vehicle_type IS NOT NULL AND vehicle_type NOT IN ('Motorcycle', 'Bicycle', 'Scooter') AS belts
    FROM passages
    WHERE speed_kmh >= 0 AND speed_kmh < 300 AND NOT isnan(speed_kmh)
        AND location IS NOT NULL AND vehicle_type IS NOT NULL AND lane IS NOT NULL AND traffic_light IS NOT NULL
),
tickets AS (
    SELECT plate_number, location, CAST(timezone('Africa/Cairo', "timestamp") AS DATE) AS local_date
    FROM judged
    WHERE "timestamp" IS NOT NULL AND plate_number IS NOT NULL AND plate_number <> ''
        AND (
            coalesce(traffic_light = 'Red' AND speed_kmh > 5 AND NOT exempt, false)
            OR coalesce(traffic_light = 'Yellow' AND speed_kmh >= 30 AND NOT exempt, false)
            OR coalesce(speed_kmh > coalesce(speed_limit, 80) AND speed_kmh < 200 AND NOT emergency, false)
            OR coalesce(belts AND NOT emergency AND seatbelt_worn IS NOT DISTINCT FROM false, false)
            OR coalesce(speed_kmh IN (120, 300), false)
        )
)
SELECT plate_number, local_date, CAST(count(DISTINCT location) AS BIGINT) AS locations,
    CAST(count(*) AS BIGINT) AS tickets
FROM tickets
GROUP BY plate_number, local_date
HAVING count(DISTINCT location) >= 2
