-- Staged results with their score, null unless valid, and that score before narrowing, to 30 places.
scored_results AS (
    SELECT * EXCLUDE (score, number), score AS score_text,
           try_cast(unrounded AS DECIMAL(5, 2)) AS score
    FROM (
        SELECT *, if(regexp_full_match(trim(score, ' '), '[+-]?[0-9]*[.]?[0-9]+'), trim(score, ' '), NULL) AS number,
               if(abs(try_cast(number AS DECIMAL(38, 30))) < 999.995, try_cast(number AS DECIMAL(38, 30)), NULL)
                   AS unrounded
        FROM staged_results
    )
)
