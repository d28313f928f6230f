FROM assessment_results JOIN learners USING (learner_id)
