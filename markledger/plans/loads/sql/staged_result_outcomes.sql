WITH ${paired_results},
fates(batch_no, fate) AS (
    SELECT batch_no, CASE WHEN learner_code IS NULL OR assessment_name IS NULL THEN 'missing_key'
                          WHEN learner_code NOT IN (SELECT learner_code FROM learners) THEN 'unknown_learner'
                          ELSE 'unknown_assessment' END
    FROM staged_results ANTI JOIN paired_results USING (assessment_name, learner_code)
    UNION ALL
    SELECT batch_no, 'skipped' FROM paired_results SEMI JOIN assessment_results USING (assessment_id, learner_id)
    UNION ALL
    SELECT batch_no, CASE WHEN score_text IS NULL THEN 'missing_score'
                          WHEN score IS NULL THEN 'invalid_score'
                          WHEN row_number() OVER arrival > 1 THEN 'repeated_pair'
                          ELSE 'added' END
    FROM paired_results ANTI JOIN assessment_results USING (assessment_id, learner_id)
    WINDOW arrival AS (PARTITION BY assessment_id, learner_id ORDER BY score IS NULL, batch_no)
)
SELECT batch_no, if(fate IN ('added', 'skipped'), fate, 'quarantined') AS outcome,
       if(fate IN ('added', 'skipped'), NULL, fate) AS reason, count(*) AS row_count
FROM fates
GROUP BY batch_no, fate
