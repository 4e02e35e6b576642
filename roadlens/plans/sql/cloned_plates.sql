WITH sightings AS (
    SELECT DISTINCT
        translate(upper(regexp_replace(plate_number, '[\s\p{Z}]', '', 'g')), '٠١٢٣٤٥٦٧٨٩', '0123456789') AS plate,
        timestamp AS at, location, lower(regexp_replace(location, '[\s\p{Z}]', '', 'g')) AS site
    FROM passages
    WHERE timestamp IS NOT NULL
)
SELECT a.plate, a.at AS first_time, a.location AS first_location, b.at AS second_time, b.location AS second_location
FROM sightings a JOIN sightings b USING (plate)
WHERE plate <> '' AND a.site <> '' AND b.site <> '' AND a.site <> b.site
  AND (a.at < b.at OR a.at = b.at AND a.location < b.location)
  AND b.at - a.at <= INTERVAL 60 SECOND
