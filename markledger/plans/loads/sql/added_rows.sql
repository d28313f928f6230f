-- The rows that one run of all loads adds, to whichever table.
WITH ${all_loads}
SELECT 'learning_modules' AS table_name, module_id AS row_id, module_code AS natural_key, * FROM added_modules
UNION ALL BY NAME SELECT 'learners' AS table_name, learner_id AS row_id, learner_code AS natural_key, * FROM added_learners
UNION ALL BY NAME
SELECT 'assessments' AS table_name, assessment_id AS row_id, assessment_name AS natural_key, * FROM added_assessments
UNION ALL BY NAME SELECT 'assessment_results' AS table_name, result_id AS row_id, * FROM added_results
