WITH kept AS (SELECT * FROM store_labels WHERE source <> 'model')
SELECT dataset_id, image_id, image_label, coalesce(bbox_ids, []) AS bbox_ids,
       coalesce(len(image_issues), 0) AS n_image_issues,
       coalesce(len(object_issues), 0) AS n_object_issues
FROM (SELECT dataset_id, id AS image_id FROM store_images)
LEFT JOIN (SELECT dataset_id, image_id, category_display_name AS image_label
           FROM kept WHERE type = 'IMAGE') USING (dataset_id, image_id)
LEFT JOIN (SELECT dataset_id, image_id, list(id ORDER BY id) AS bbox_ids
           FROM kept WHERE type = 'OBJECT' GROUP BY ALL) USING (dataset_id, image_id)
LEFT JOIN ($collect_image_issues) USING (dataset_id, image_id)
LEFT JOIN ($collect_object_issues) USING (dataset_id, image_id)
