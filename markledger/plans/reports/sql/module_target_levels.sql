WITH ${module_figures},
held AS (
    SELECT module_code, result_count, passed_count,
           unnest(['minimum', 'standard', 'stretch']) AS target_name, unnest([70, 80, 90]) AS target_percent
    FROM module_figures
)
SELECT module_code, target_name, target_percent, result_count, passed_count,
       if(100 * passed_count < target_percent * result_count, 'Below target', 'On target') AS status,
       greatest(ceil(target_percent * result_count * 0.01)::BIGINT - passed_count, 0) AS passes_short
FROM held
