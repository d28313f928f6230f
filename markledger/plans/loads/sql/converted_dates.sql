SELECT batch_no, assessment_name, s.assessment_date AS assessment_date_text,
       if(regexp_full_match(s.assessment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND s.assessment_date >= '0001',
          try_cast(s.assessment_date AS DATE), NULL) AS assessment_date
FROM staged_assessments s
