SELECT learner_code,
       count(*) AS assessments_taken,
       ((sum(score) * 10000000)::BIGINT // count(*) * 0.0000001)::DECIMAL(9, 6) AS average_score,
       count(*) FILTER (passed) AS passed_assessments,
       count(*) FILTER (NOT passed) AS failed_assessments,
       CASE WHEN min(assessment_date) >= DATE '2024-10-01' THEN 'inserted'
            WHEN max(assessment_date) < DATE '2024-10-01' THEN 'unchanged'
            ELSE 'updated' END AS action
FROM learners
JOIN assessment_results USING (learner_id)
JOIN assessments USING (assessment_id)
GROUP BY learner_code
