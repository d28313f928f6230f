WITH counts(table_name, by_rule) AS (
    SELECT 'learning_modules', MAP {
        'primary_key': count(*) FILTER (module_id IS NULL OR ids > 1),
        'unique_key': count(module_code) FILTER (codes > 1),
        'module_code_filled': count(*) - count(module_code),
        'module_code_fits': count(*) FILTER (length(module_code) > 20),
        'module_name_filled': count(*) - count(module_name),
        'module_name_fits': count(*) FILTER (length(module_name) > 100),
        'topic_area_filled': count(*) - count(topic_area),
        'topic_area_fits': count(*) FILTER (length(topic_area) > 100)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY module_id) AS ids, count(*) OVER (PARTITION BY module_code) AS codes
          FROM learning_modules)
    UNION ALL
    SELECT 'learners', MAP {
        'primary_key': count(*) FILTER (learner_id IS NULL OR ids > 1),
        'unique_key': count(learner_code) FILTER (codes > 1),
        'learner_code_filled': count(*) - count(learner_code),
        'learner_code_fits': count(*) FILTER (length(learner_code) > 20),
        'learner_name_filled': count(*) - count(learner_name),
        'learner_name_fits': count(*) FILTER (length(learner_name) > 100)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY learner_id) AS ids, count(*) OVER (PARTITION BY learner_code) AS codes
          FROM learners)
    UNION ALL
    SELECT 'assessments', MAP {
        'primary_key': count(*) FILTER (assessment_id IS NULL OR ids > 1),
        'module_id_exists': count(module_id) FILTER (module_id NOT IN (SELECT module_id FROM learning_modules)),
        'module_id_filled': count(*) - count(module_id),
        'assessment_name_filled': count(*) - count(assessment_name),
        'assessment_name_fits': count(*) FILTER (length(assessment_name) > 100),
        'assessment_date_filled': count(*) - count(assessment_date),
        'max_score_filled': count(*) - count(max_score),
        'pass_score_filled': count(*) - count(pass_score)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY assessment_id) AS ids FROM assessments)
    UNION ALL
    SELECT 'assessment_results', MAP {
        'primary_key': count(*) FILTER (result_id IS NULL OR ids > 1),
        'unique_key': count(*) FILTER (pairs > 1 AND assessment_id IS NOT NULL AND learner_id IS NOT NULL),
        'assessment_id_exists':
            count(assessment_id) FILTER (assessment_id NOT IN (SELECT assessment_id FROM assessments)),
        'learner_id_exists': count(learner_id) FILTER (learner_id NOT IN (SELECT learner_id FROM learners)),
        'assessment_id_filled': count(*) - count(assessment_id),
        'learner_id_filled': count(*) - count(learner_id),
        'score_filled': count(*) - count(score),
        'passed_filled': count(*) - count(passed)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY result_id) AS ids,
                 count(*) OVER (PARTITION BY assessment_id, learner_id) AS pairs
          FROM assessment_results)
)
SELECT *, violating_rows = 0 AS holds
FROM (SELECT table_name, unnest(map_keys(by_rule)) AS rule_name, unnest(map_values(by_rule)) AS violating_rows
      FROM counts)
