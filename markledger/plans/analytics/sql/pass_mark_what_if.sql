WITH regraded AS (
    SELECT *, score >= pass_score + max_score * shift_percent * 0.01 AS passes
    FROM (SELECT *, unnest([-10, -5, 0, 5, 10]) AS shift_percent FROM assessments)
    JOIN learning_modules USING (module_id)
    JOIN assessment_results USING (assessment_id)
)
SELECT module_code, shift_percent, count(*) AS result_count,
       count(*) FILTER (passes) AS passed_count,
       count(*) FILTER (passes <> passed) AS changed_results,
       (100000 * passed_count // result_count * 0.001)::DECIMAL(5, 2) AS pass_rate_percent,
       if(100 * passed_count < 80 * result_count, 'Below target', 'On target') AS status
FROM regraded
GROUP BY module_code, shift_percent
