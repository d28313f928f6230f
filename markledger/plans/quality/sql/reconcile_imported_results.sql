WITH pairs AS (
    SELECT assessment_id, learner_id,
           CASE WHEN count(i.assessment_id) = 0 THEN 'stored'
                WHEN count(r.result_id) = 0 THEN 'imported'
                WHEN bool_and((i.score = r.score AND i.passed = r.passed) IS TRUE) THEN 'equal'
                ELSE 'different' END AS class
    FROM assessment_results r
    FULL JOIN (FROM imported_results WHERE assessment_id IS NOT NULL AND learner_id IS NOT NULL) i
        USING (assessment_id, learner_id)
    GROUP BY 1, 2
)
SELECT assessment_id,
       count(*) FILTER (class = 'stored') AS only_stored,
       count(*) FILTER (class = 'imported') AS only_imported,
       count(*) FILTER (class = 'equal') AS equal_pairs,
       count(*) FILTER (class = 'different') AS different_pairs
FROM pairs
GROUP BY assessment_id
