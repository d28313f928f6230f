FROM assessments
