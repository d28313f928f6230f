SELECT learner_code, module_code, count(*) AS result_count, count(*) FILTER (passed) AS passed_count,
       ((sum(score) * 10000000)::BIGINT // count(*) * 0.0000001)::DECIMAL(9, 6) AS average_score,
       max(score) AS best_score, min(assessment_date) AS first_date, max(assessment_date) AS last_date,
       last(score ORDER BY assessment_date, assessment_id) AS last_score,
       last(passed ORDER BY assessment_date, assessment_id) AS last_passed
FROM learning_modules
JOIN assessments USING (module_id)
JOIN assessment_results USING (assessment_id)
JOIN learners USING (learner_id)
GROUP BY learner_code, module_code
