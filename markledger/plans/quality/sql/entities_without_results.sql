SELECT 'learner' AS entity, learner_id AS entity_id, learner_code AS natural_key
FROM learners ANTI JOIN assessment_results USING (learner_id)
UNION ALL
SELECT 'assessment', assessment_id, assessment_name
FROM assessments ANTI JOIN assessment_results USING (assessment_id)
UNION ALL
SELECT 'module', module_id, module_code
FROM learning_modules ANTI JOIN (FROM assessments SEMI JOIN assessment_results USING (assessment_id)) USING (module_id)
