SELECT *, 'assessment_id' AS column_name
FROM imported_results ANTI JOIN assessments USING (assessment_id)
WHERE assessment_id IS NOT NULL
UNION ALL
SELECT *, 'learner_id'
FROM imported_results ANTI JOIN learners USING (learner_id)
WHERE learner_id IS NOT NULL
