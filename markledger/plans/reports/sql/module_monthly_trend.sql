WITH months AS (
    SELECT module_code, date_trunc('month', assessment_date)::DATE AS month_start,
           count(*) AS results, count(*) FILTER (passed) AS passes,
           (100000 * passes // results * 0.001)::DECIMAL(5, 2) AS rate
    FROM learning_modules
    JOIN assessments USING (module_id)
    JOIN assessment_results USING (assessment_id)
    GROUP BY 1, 2
)
SELECT m.module_code, m.month_start, m.results AS result_count, m.rate AS pass_rate_percent,
       (m.rate - max(e.rate) FILTER (date_diff('month', e.month_start, m.month_start) = 1))::DECIMAL(5, 2)
           AS change_points,
       (100000 * sum(e.passes)::BIGINT // sum(e.results)::BIGINT * 0.001)::DECIMAL(5, 2) AS rolling_rate_percent,
       if(100 * sum(e.passes) < 80 * sum(e.results), 'Below target', 'On target') AS status
FROM months m
JOIN months e ON e.module_code = m.module_code AND date_diff('month', e.month_start, m.month_start) BETWEEN 0 AND 2
GROUP BY m.module_code, m.month_start, m.results, m.rate
