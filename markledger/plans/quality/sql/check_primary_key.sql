SELECT result_id, count(*) AS row_count
FROM imported_results
GROUP BY result_id
HAVING count(*) > 1 OR result_id IS NULL
