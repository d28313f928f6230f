SELECT assessment_id, count(*) AS result_count, count(*) FILTER (passed) AS passed_count,
       sum(score)::DECIMAL(20, 2) AS score_sum, min(result_id) AS lowest_result_id, max(result_id) AS highest_result_id
FROM assessment_results SEMI JOIN assessments USING (assessment_id)
GROUP BY assessment_id
