WITH dated AS (FROM assessment_results JOIN assessments USING (assessment_id)),
days AS (SELECT DISTINCT learner_id, assessment_date AS today FROM dated)
SELECT learner_id, today AS assessment_date,
       count(*) FILTER (dated.assessment_date = today) AS day_results,
       count(*) AS assessments_taken,
       count(*) FILTER (passed) AS passed_assessments,
       ((sum(score) * 10000000)::BIGINT // count(*) * 0.0000001)::DECIMAL(9, 6) AS average_score,
       min(nullif(today - dated.assessment_date, 0))::INTEGER AS days_since_previous
FROM days JOIN dated USING (learner_id)
WHERE dated.assessment_date <= today
GROUP BY learner_id, today
