FROM staged_learners ANTI JOIN learners USING (learner_code)
