WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY learner_id ORDER BY assessment_date, assessment_id) AS result_no,
           row_number() OVER (PARTITION BY learner_id, passed ORDER BY assessment_date, assessment_id) AS alike_no,
           count(*) OVER (PARTITION BY learner_id) AS last_no
    FROM assessment_results JOIN assessments USING (assessment_id) JOIN learners USING (learner_id)
)
SELECT learner_code, min(result_no) AS start_no, count(*) AS streak_length,
       min(assessment_date) AS first_date, max(assessment_date) AS last_date,
       count(DISTINCT module_id) AS module_count, max(result_no) = max(last_no) AS ongoing
FROM numbered
WHERE NOT passed
GROUP BY learner_code, result_no - alike_no
HAVING count(*) >= 3
