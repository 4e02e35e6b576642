-- Newest non-empty files per container: ten violation-record files, two summary files.
SELECT container, path, timezone('UTC', modified_at) AS modified_at, size, CAST(rank AS INTEGER) AS rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY container ORDER BY modified_at DESC, path ASC) AS rank
    FROM container_files
    WHERE size > 0 AND container IN ('violations', 'output')
)
WHERE rank <= CASE container WHEN 'violations' THEN 10 ELSE 2 END
