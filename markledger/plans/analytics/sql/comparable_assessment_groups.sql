WITH RECURSIVE sittings AS (FROM assessment_results JOIN assessments USING (assessment_id)),
links AS (
    SELECT DISTINCT a.assessment_id AS here, b.assessment_id AS there
    FROM sittings a JOIN sittings b USING (module_id, learner_id)
),
reachable(assessment_id, reached) AS (
    SELECT assessment_id, assessment_id FROM assessments
    UNION
    SELECT assessment_id, there FROM reachable JOIN links ON here = reached
),
grouped AS (SELECT assessment_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY 1)
SELECT assessment_id, module_id, group_id, group_size FROM assessments JOIN grouped USING (assessment_id)
