WITH ${all_loads}
SELECT result_id, assessment_id, learner_id, assessment_name, learner_code, score, passed
FROM added_results
JOIN known_assessments USING (assessment_id)
JOIN known_learners USING (learner_id)
