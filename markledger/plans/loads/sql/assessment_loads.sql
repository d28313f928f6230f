-- Expects known_modules, whose batch_no is null for those that were stored from the start.
matched_assessments AS (
    SELECT s.*, m.module_id
    FROM staged_assessments s
    JOIN known_modules m ON m.module_code = s.module_code AND (m.batch_no > s.batch_no) IS NOT TRUE
),
assessment_candidates AS (
    WITH RECURSIVE converted AS (
        SELECT module_id, assessment_name, batch_no,
               if(regexp_full_match(assessment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND assessment_date >= '0001',
                  try_cast(assessment_date AS DATE), NULL) AS assessment_date,
               if(regexp_full_match(trim(max_score, ' '), '[+-]?[0-9]*[.]?[0-9]+'),
                  round(try_cast(max_score AS DECIMAL(38, 30)), 2), NULL) AS max_score,
               if(regexp_full_match(trim(pass_score, ' '), '[+-]?[0-9]*[.]?[0-9]+'),
                  round(try_cast(pass_score AS DECIMAL(38, 30)), 2), NULL) AS pass_score
        FROM matched_assessments ANTI JOIN assessments USING (assessment_name)
    ),
    offers AS (
        SELECT *, assessment_name AS load_key, false AS must_be_unique,
               (length(assessment_name) <= 100 AND assessment_date IS NOT NULL
                AND abs(max_score) < 1000 AND abs(pass_score) < 1000) IS NOT TRUE AS faulty
        FROM converted
    ),
    ${replayed_offers}
),
added_assessments AS (
    SELECT (SELECT coalesce(max(assessment_id), 0) FROM assessments) + row_number() OVER (
               ORDER BY batch_no, assessment_name, module_id, assessment_date, max_score, pass_score
           ) AS assessment_id,
           module_id, assessment_name, assessment_date,
           max_score::DECIMAL(5, 2) AS max_score, pass_score::DECIMAL(5, 2) AS pass_score, batch_no
    FROM assessment_candidates WHERE accepted
)
