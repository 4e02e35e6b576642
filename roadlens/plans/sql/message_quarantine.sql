-- Messages whose body is not one complete JSON object.
SELECT partition_id, "offset", timezone('UTC', enqueued_time) AS enqueued_time, body
FROM hub_messages
WHERE NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false)
