usable_results AS (
    SELECT *, (score * 10000)::BIGINT / (max_score * 100)::BIGINT AS share
    FROM assessment_results JOIN assessments USING (assessment_id)
    WHERE max_score > 0 AND score BETWEEN 0 AND max_score
)
