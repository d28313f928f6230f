SELECT CASE grouping(topic_area, module_code) WHEN 0 THEN 'module' WHEN 1 THEN 'topic' ELSE 'total' END AS level,
       topic_area, module_code,
       count(*) AS result_count,
       count(DISTINCT learner_id) AS learner_count,
       ((sum(score) * 10000000)::BIGINT // count(*) * 0.0000001)::DECIMAL(9, 6) AS average_score,
       count(*) FILTER (passed) AS passed_count,
       (100000 * passed_count // count(*) * 0.001)::DECIMAL(5, 2) AS pass_rate_percent
FROM learning_modules
JOIN assessments USING (module_id)
JOIN assessment_results USING (assessment_id)
GROUP BY ROLLUP (topic_area, module_code)
HAVING count(*) > 0
