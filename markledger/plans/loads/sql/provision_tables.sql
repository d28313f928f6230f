SELECT 'learning_modules' AS table_name,
       unnest(['module_id', 'module_code', 'module_name', 'topic_area']) AS column_name,
       unnest([1, 2, 3, 4]) AS column_no,
       unnest(['bigint', 'string', 'string', 'string']) AS data_type,
       count(*) AS row_count,
       unnest([count(DISTINCT module_id), count(DISTINCT module_code), count(DISTINCT module_name),
               count(DISTINCT topic_area)]) AS distinct_values
FROM learning_modules
UNION ALL
SELECT 'learners', unnest(['learner_id', 'learner_code', 'learner_name']), unnest([1, 2, 3]),
       unnest(['bigint', 'string', 'string']), count(*),
       unnest([count(DISTINCT learner_id), count(DISTINCT learner_code), count(DISTINCT learner_name)])
FROM learners
UNION ALL
SELECT 'assessments',
       unnest(['assessment_id', 'module_id', 'assessment_name', 'assessment_date', 'max_score', 'pass_score']),
       unnest([1, 2, 3, 4, 5, 6]),
       unnest(['bigint', 'bigint', 'string', 'date', 'decimal(5,2)', 'decimal(5,2)']), count(*),
       unnest([count(DISTINCT assessment_id), count(DISTINCT module_id), count(DISTINCT assessment_name),
               count(DISTINCT assessment_date), count(DISTINCT max_score), count(DISTINCT pass_score)])
FROM assessments
UNION ALL
SELECT 'assessment_results', unnest(['result_id', 'assessment_id', 'learner_id', 'score', 'passed']),
       unnest([1, 2, 3, 4, 5]), unnest(['bigint', 'bigint', 'bigint', 'decimal(5,2)', 'boolean']), count(*),
       unnest([count(DISTINCT result_id), count(DISTINCT assessment_id), count(DISTINCT learner_id),
               count(DISTINCT score), count(DISTINCT passed)])
FROM assessment_results
