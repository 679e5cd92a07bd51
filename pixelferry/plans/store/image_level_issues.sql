SELECT image_id, dataset_id, confidence, description, issue_subject_id AS duplicate_group_id,
       issue_type
FROM ($typed_issues) WHERE cause IS NULL
