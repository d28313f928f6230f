SELECT batch_no, assessment_name, assessment_id, pass_score, learner_code, learner_id
FROM staged_results JOIN assessments USING (assessment_name) JOIN learners USING (learner_code)
