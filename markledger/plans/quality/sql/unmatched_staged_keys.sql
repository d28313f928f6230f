WITH staged(column_name, key_value, batch_no) AS (
    SELECT 'module_code', module_code, batch_no FROM staged_assessments
    UNION ALL SELECT 'assessment_name', assessment_name, batch_no FROM staged_results
    UNION ALL SELECT 'learner_code', learner_code, batch_no FROM staged_results
),
known(column_name, key_value) AS (
    SELECT 'module_code', module_code FROM learning_modules
    UNION ALL SELECT 'assessment_name', assessment_name FROM assessments
    UNION ALL SELECT 'learner_code', learner_code FROM learners
)
SELECT column_name, key_value, count(*) AS row_count, min(batch_no) AS first_batch_no,
       concat(column_name, lower(trim(key_value, ' ')))
           IN (SELECT concat(column_name, lower(trim(key_value, ' '))) FROM known) AS near_match
FROM staged ANTI JOIN known USING (column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY column_name, key_value
