WITH ${module_figures},
figures AS (
    SELECT assessment_id, count(*) AS result_count,
           ((sum(score) * 10000000)::BIGINT // count(*) * 0.0000001)::DECIMAL(9, 6) AS average_score,
           (100000 * count(*) FILTER (passed) // count(*) * 0.001)::DECIMAL(5, 2) AS pass_rate_percent,
           if(100 * count(*) FILTER (passed) < 80 * count(*), 'Below target', 'On target') AS status
    FROM assessment_results
    GROUP BY assessment_id
)
SELECT assessment_id, assessment_name, assessment_date, module_code,
       f.result_count, f.average_score, f.pass_rate_percent, f.status,
       (f.pass_rate_percent - m.pass_rate_percent)::DECIMAL(5, 2) AS gap_to_module
FROM figures f
JOIN assessments USING (assessment_id)
JOIN learning_modules USING (module_id)
JOIN module_figures m USING (module_code)
