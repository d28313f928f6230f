SELECT result_id,
       unnest(list_where(
           ['negative_score', 'above_maximum', 'passed_below_mark', 'failed_despite_mark'],
           [score < 0, score > max_score, passed AND score < pass_score, NOT passed AND score >= pass_score]
       )) AS problem,
       assessment_id, learner_id, score, max_score, pass_score
FROM assessment_results JOIN assessments USING (assessment_id)
