WITH windowed AS (
    SELECT module_code, passed, assessment_date - unnest(range(28))::INTEGER AS window_start
    FROM learning_modules JOIN assessments USING (module_id) JOIN assessment_results USING (assessment_id)
)
SELECT module_code, window_start, count(*) AS result_count, count(*) FILTER (passed) AS passed_count,
       (100000 * passed_count // result_count * 0.001)::DECIMAL(5, 2) AS pass_rate_percent,
       if(100 * passed_count < 80 * result_count, 'Below target', 'On target') AS status
FROM windowed
WHERE isodow(window_start) = 1
GROUP BY module_code, window_start
