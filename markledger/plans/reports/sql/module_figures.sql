module_figures AS (
    SELECT module_code, any_value(module_name) AS module_name,
           count(*) AS result_count,
           ((sum(score) * 10000000)::BIGINT // result_count * 0.0000001)::DECIMAL(9, 6) AS average_score,
           count(*) FILTER (passed) AS passed_count,
           (100000 * passed_count // result_count * 0.001)::DECIMAL(5, 2) AS pass_rate_percent,
           if(100 * passed_count < 80 * result_count, 'Below target', 'On target') AS status
    FROM learning_modules
    JOIN assessments USING (module_id)
    JOIN assessment_results USING (assessment_id)
    GROUP BY module_code
)
