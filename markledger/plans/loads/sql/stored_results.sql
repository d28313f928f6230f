FROM assessment_results
