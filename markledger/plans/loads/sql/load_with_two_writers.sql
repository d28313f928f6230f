-- The inner table of the same name stands for the results as the feed load leaves them.
WITH fed AS MATERIALIZED (SELECT * EXCLUDE (batch_no) FROM (${load_results_with_quarantine})),
after_feed AS (FROM assessment_results UNION ALL FROM fed)
SELECT *, 'feed' AS writer FROM fed
UNION ALL
SELECT *, 'import' FROM (WITH assessment_results AS (FROM after_feed) FROM (${insert_if_absent}))
