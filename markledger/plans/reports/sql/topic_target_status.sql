SELECT topic_area,
       (100000 * count(*) FILTER (passed) // count(*) * 0.001)::DECIMAL(5, 2) AS pass_rate_percent,
       if(100 * count(*) FILTER (passed) < 80 * count(*), 'Below target', 'On target') AS status
FROM learning_modules JOIN assessments USING (module_id) JOIN assessment_results USING (assessment_id)
GROUP BY topic_area
