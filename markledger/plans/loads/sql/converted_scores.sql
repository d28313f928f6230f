WITH ${scored_results}
SELECT batch_no, assessment_name, learner_code, score_text, score FROM scored_results
