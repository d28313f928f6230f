SELECT learner_id AS id, learner_code AS code, learner_name AS name, 'learner' AS role FROM learners
