SELECT assessment_date, count(*) FILTER (passed) AS passed_count, count(*) FILTER (NOT passed) AS failed_count
FROM assessment_results JOIN assessments USING (assessment_id)
GROUP BY assessment_date
