WITH shared AS (
    SELECT assessment_name, count(*) AS assessment_count, count(DISTINCT module_id) AS module_count,
           min(assessment_date) AS first_date, max(assessment_date) AS last_date,
           (SELECT count(*) FROM staged_results s WHERE s.assessment_name = a.assessment_name) AS staged_rows
    FROM assessments a
    GROUP BY assessment_name
    HAVING count(*) > 1
)
SELECT *, staged_rows * (assessment_count - 1) AS extra_pairings FROM shared
