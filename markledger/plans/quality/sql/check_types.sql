WITH ${staged_cells}
SELECT table_name, batch_no, column_name, value AS bad_value,
       CASE WHEN column_name LIKE '%code' THEN if(length(value) > 20, 'too_long', NULL)
            WHEN column_name = 'assessment_date' THEN if(
                regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND value >= '0001'
                AND try_cast(value AS DATE) IS NOT NULL, NULL, 'not_a_date')
            WHEN column_name NOT LIKE '%score' THEN if(length(value) > 100, 'too_long', NULL)
            WHEN NOT regexp_full_match(trim(value, ' '), '[+-]?[0-9]*[.]?[0-9]+') THEN 'not_a_number'
            WHEN (abs(try_cast(value AS DECIMAL(38, 30))) < 999.995) IS NOT TRUE THEN 'out_of_range' END AS problem,
       count(*) AS row_count
FROM cells
WHERE value IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL
