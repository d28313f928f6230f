SELECT *, 'assessment_name' AS column_name FROM staged_results WHERE assessment_name IS NULL
UNION ALL SELECT *, 'learner_code' FROM staged_results WHERE learner_code IS NULL
UNION ALL SELECT *, 'score' FROM staged_results WHERE score IS NULL
