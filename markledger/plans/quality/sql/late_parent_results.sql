WITH dated AS (
    SELECT assessment_name, learner_code, score, batch_no,
           if(learner_code IN (SELECT learner_code FROM learners), batch_no,
              (SELECT min(batch_no) FROM staged_learners s WHERE s.learner_code = r.learner_code)) AS learner_from,
           if(assessment_name IN (SELECT assessment_name FROM assessments), batch_no,
              (SELECT min(batch_no) FROM staged_assessments s WHERE s.assessment_name = r.assessment_name))
               AS assessment_from
    FROM staged_results r
)
SELECT assessment_name, learner_code, score, batch_no,
       greatest(learner_from, assessment_from) AS ready_batch_no,
       CASE WHEN learner_from <= batch_no THEN 'assessment'
            WHEN assessment_from <= batch_no THEN 'learner'
            ELSE 'both' END AS waits_for
FROM dated
WHERE learner_from IS NOT NULL AND assessment_from IS NOT NULL AND ready_batch_no > batch_no
