SELECT dataset_id, issue_subject_id AS duplicate_group_id,
       count(DISTINCT image_id) AS n_images, min(image_id) AS first_image_id,
       min(confidence) FILTER (isfinite(confidence)) AS min_confidence,
       count(DISTINCT image_label) AS n_labels,
       count(DISTINCT image_id) FILTER (image_label IS NULL) AS n_unlabelled,
       count(DISTINCT image_label) > 1 AS mixed_labels
FROM ($issues_of_stored_images)
LEFT JOIN (FROM ($image_labels) WHERE image_label IS NOT NULL) USING (dataset_id, image_id)
WHERE cause IS NULL AND issue_subject_id IS NOT NULL
GROUP BY 1, 2
