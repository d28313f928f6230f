WITH ${paired_results}
SELECT batch_no, assessment_id, learner_id, score_text, pass_score, passed
FROM paired_results JOIN assessments USING (assessment_id)
WHERE score IS NOT NULL
