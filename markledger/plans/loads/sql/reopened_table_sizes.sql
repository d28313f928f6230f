SELECT 'learning_modules' AS table_name, count(*) AS row_count, coalesce(max(module_id), 0) + 1 AS next_id
FROM learning_modules
UNION ALL SELECT 'learners', count(*), coalesce(max(learner_id), 0) + 1 FROM learners
UNION ALL SELECT 'assessments', count(*), coalesce(max(assessment_id), 0) + 1 FROM assessments
UNION ALL SELECT 'assessment_results', count(*), coalesce(max(result_id), 0) + 1 FROM assessment_results
