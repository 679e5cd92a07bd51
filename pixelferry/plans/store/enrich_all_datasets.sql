SELECT dataset_id, image_id, image_uri, image_label, image_issues, object_labels, object_issues
FROM (SELECT dataset_id, id AS image_id, image_uri FROM store_images)
LEFT JOIN ($image_labels) USING (dataset_id, image_id)
LEFT JOIN ($collect_object_labels) USING (dataset_id, image_id)
LEFT JOIN ($collect_object_issues) USING (dataset_id, image_id)
LEFT JOIN ($collect_image_issues) USING (dataset_id, image_id)
