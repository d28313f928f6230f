WITH single AS (
    FROM imported_results ANTI JOIN assessment_results USING (assessment_id, learner_id)
    QUALIFY count(*) OVER (PARTITION BY assessment_id, learner_id) = 1
)
SELECT (SELECT coalesce(max(result_id), 0) FROM assessment_results)
           + row_number() OVER (ORDER BY assessment_id, learner_id) AS result_id,
       assessment_id, learner_id, score, passed
FROM single
SEMI JOIN assessments USING (assessment_id)
SEMI JOIN learners USING (learner_id)
WHERE score IS NOT NULL AND passed IS NOT NULL
