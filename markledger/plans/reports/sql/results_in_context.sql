SELECT result_id, assessment_id, learner_id, score, passed, learner_code, learner_name,
       module_id, assessment_name, assessment_date, max_score, pass_score, module_code, module_name, topic_area
FROM learning_modules
JOIN assessments USING (module_id)
JOIN assessment_results USING (assessment_id)
JOIN learners USING (learner_id)
