SELECT assessment_id, assessment_name, count(*) AS result_count,
       (100000 * count(*) FILTER (passed) // count(*) * 0.001)::DECIMAL(5, 2) AS pass_rate_percent
FROM assessment_results JOIN assessments USING (assessment_id)
GROUP BY ALL
ORDER BY pass_rate_percent, result_count DESC, assessment_id
