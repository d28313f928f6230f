SELECT year(assessment_date)::INTEGER AS year,
       ['spring', 'summer', 'autumn'][(month(assessment_date) + 3) // 4] AS term,
       count(*) AS result_count,
       (100000 * count(*) FILTER (passed) // count(*) * 0.001)::DECIMAL(5, 2) AS pass_rate_percent
FROM assessment_results JOIN assessments USING (assessment_id)
GROUP BY 1, 2
