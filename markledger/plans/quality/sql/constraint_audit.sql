WITH flagged AS (
    SELECT [
        result_id IS NULL OR count(*) OVER (PARTITION BY result_id) > 1,
        assessment_id IS NULL, learner_id IS NULL, score IS NULL, passed IS NULL,
        assessment_id IS NOT NULL AND learner_id IS NOT NULL
            AND count(*) OVER (PARTITION BY assessment_id, learner_id) > 1,
        assessment_id IS NOT NULL AND assessment_id NOT IN (SELECT assessment_id FROM assessments),
        learner_id IS NOT NULL AND learner_id NOT IN (SELECT learner_id FROM learners)
    ] AS broken
    FROM imported_results
),
rules AS (
    SELECT unnest(range(1, 10)) AS rule_no,
           unnest(['primary_key', 'assessment_id_filled', 'learner_id_filled', 'score_filled', 'passed_filled',
                   'unique_pair', 'assessment_exists', 'learner_exists', 'all_rules']) AS rule_name
)
SELECT rule_name,
       (SELECT count(*) FROM flagged) AS checked_rows,
       (SELECT count(*) FROM flagged WHERE coalesce(broken[rule_no], list_contains(broken, true))) AS violating_rows,
       NOT EXISTS (FROM flagged WHERE coalesce(broken[rule_no], list_contains(broken, true))) AS holds
FROM rules
