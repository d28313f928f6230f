WITH ${learner_loads}
FROM added_learners
