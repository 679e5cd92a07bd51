SELECT dataset_id, image_id, bbox_id, issue_type, confidence, image_uri,
       found IS NOT NULL AS box_found, label, bbox
FROM ($object_level_issues)
LEFT JOIN (SELECT dataset_id, id AS image_id, image_uri FROM store_images)
  USING (dataset_id, image_id)
LEFT JOIN (SELECT *, true AS found FROM ($object_labels)) USING (dataset_id, image_id, bbox_id)
