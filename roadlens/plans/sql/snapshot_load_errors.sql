-- Non-empty stored files whose bytes are not valid UTF-8.
SELECT path, container
FROM container_files
WHERE size > 0 AND try(decode(content)) IS NULL
