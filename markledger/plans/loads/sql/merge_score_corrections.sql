WITH ${paired_results},
winners AS (
    FROM paired_results WHERE score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY assessment_id, learner_id ORDER BY batch_no DESC, entered_at DESC NULLS LAST, unrounded DESC
    ) = 1
)
SELECT r.result_id, assessment_id, learner_id, r.score AS old_score, w.score, w.passed, 'updated' AS action
FROM winners w JOIN assessment_results r USING (assessment_id, learner_id)
WHERE w.score <> r.score
UNION ALL
SELECT (SELECT coalesce(max(result_id), 0) FROM assessment_results)
           + row_number() OVER (ORDER BY assessment_id, learner_id),
       assessment_id, learner_id, NULL, score, passed, 'inserted'
FROM winners ANTI JOIN assessment_results USING (assessment_id, learner_id)
