-- Inner tables of the same names stand for the feed and the stored tables as each run finds them.
WITH in_time AS (FROM staged_results WHERE batch_no < (SELECT max(batch_no) FROM staged_results)),
first_run AS MATERIALIZED (WITH staged_results AS (FROM in_time) FROM (${added_rows})),
later_modules AS (
    FROM learning_modules
    UNION ALL SELECT module_id, module_code, module_name, topic_area FROM first_run WHERE table_name = 'learning_modules'
),
later_learners AS (
    FROM learners UNION ALL SELECT learner_id, learner_code, learner_name FROM first_run WHERE table_name = 'learners'
),
later_assessments AS (
    FROM assessments
    UNION ALL SELECT assessment_id, module_id, assessment_name, assessment_date, max_score, pass_score
    FROM first_run WHERE table_name = 'assessments'
),
later_results AS (
    FROM assessment_results
    UNION ALL SELECT result_id, assessment_id, learner_id, score, passed
    FROM first_run WHERE table_name = 'assessment_results'
),
second_run AS MATERIALIZED (
    WITH learning_modules AS (FROM later_modules), learners AS (FROM later_learners),
         assessments AS (FROM later_assessments), assessment_results AS (FROM later_results)
    FROM (${added_rows})
)
SELECT table_name, row_id, run_no, batch_no, natural_key,
       if(result_id IS NULL, NULL, assessment_id) AS assessment_id, if(result_id IS NULL, NULL, learner_id) AS learner_id,
       score, passed
FROM (SELECT 1 AS run_no, * FROM first_run UNION ALL SELECT 2, * FROM second_run)
