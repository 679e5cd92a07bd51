SELECT image_id, dataset_id, confidence, description, issue_subject_id AS duplicate_group_id,
       issue_type, cause AS bbox_id
FROM ($typed_issues) WHERE cause IS NOT NULL
