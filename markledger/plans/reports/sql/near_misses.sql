SELECT result_id, assessment_id, learner_id, score, pass_score
FROM assessment_results JOIN assessments USING (assessment_id)
WHERE NOT passed AND pass_score - score BETWEEN 0.01 AND 2
