SELECT result_id, score, max_score,
       ((score * 100)::BIGINT * 1000000000 // nullif((max_score * 100)::BIGINT, 0) * 0.0000001)::DECIMAL(13, 6)
           AS percentage
FROM assessment_results JOIN assessments USING (assessment_id)
