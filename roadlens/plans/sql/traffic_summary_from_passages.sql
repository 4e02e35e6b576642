-- Judge passages, keep valid readings, and summarise per location and right-closed
-- five-minute window (start, end], window_end being the first multiple of five
-- minutes at or after the event time.
WITH judged AS (
    SELECT *,
        coalesce(vehicle_type IN ('Ambulance', 'Fire Truck', 'Police'), false) AS emergency,
        coalesce(vehicle_type IN ('Ambulance', 'Fire Truck', 'Police'), false)
            OR coalesce(accident_in_lane, false) OR coalesce(pedestrians_crossing, false) AS exempt,
        vehicle_type IS NOT NULL AND vehicle_type NOT IN ('Motorcycle', 'Bicycle', 'Scooter') AS belts
    FROM passages
),
flags AS (
    SELECT *,
        coalesce(traffic_light = 'Red' AND speed_kmh > 5 AND NOT exempt, false) AS red,
        coalesce(traffic_light = 'Yellow' AND speed_kmh >= 30 AND NOT exempt, false) AS yellow,
        coalesce(speed_kmh > coalesce(speed_limit, 80) AND speed_kmh < 200 AND NOT emergency, false) AS speeding,
        coalesce(belts AND NOT emergency AND seatbelt_worn IS NOT DISTINCT FROM false, false) AS belt,
        coalesce(speed_kmh IN (120, 300), false) AS reckless
    FROM judged
    WHERE speed_kmh >= 0 AND speed_kmh < 300 AND NOT isnan(speed_kmh)
        AND location IS NOT NULL AND vehicle_type IS NOT NULL AND lane IS NOT NULL AND traffic_light IS NOT NULL
        AND "timestamp" IS NOT NULL
),
windowed AS (
    SELECT *, make_timestamp(((epoch_us("timestamp") + 299999999) // 300000000) * 300000000) AS window_end
    FROM flags
)
SELECT
    location,
    window_end - INTERVAL 5 MINUTE AS window_start,
    window_end,
    CAST(count(*) AS BIGINT) AS total_vehicles,
    avg(speed_kmh) AS avg_speed,
    CAST(count(*) FILTER (WHERE red OR yellow OR speeding OR belt OR reckless) AS BIGINT) AS total_violation_count,
    CAST(count(DISTINCT plate_number) AS BIGINT) AS distinct_plate_count,
    CAST(count(*) FILTER (WHERE red) AS BIGINT) AS red_light_violation_count,
    CAST(count(*) FILTER (WHERE yellow) AS BIGINT) AS yellow_light_violation_count,
    CAST(count(*) FILTER (WHERE speeding) AS BIGINT) AS speed_violation_count,
    CAST(count(*) FILTER (WHERE belt) AS BIGINT) AS seatbelt_violation_count,
    CAST(count(*) FILTER (WHERE reckless) AS BIGINT) AS reckless_driving_anomaly_count
FROM windowed
GROUP BY location, window_end
