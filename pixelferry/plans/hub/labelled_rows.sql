SELECT r.*, d.dataset_id IS NOT NULL AS is_listed,
       coalesce(label_key <> '', false) AS wants_classes,
       coalesce(bbox_key <> '', false) AS wants_boxes,
       coalesce(len(bbox_label_names) > 0, false) AS has_names,
       if(one_indexed, ['Unknown'] || bbox_label_names, bbox_label_names) AS object_names,
       CASE WHEN label >= 0 AND label < len(class_names) THEN class_names[label + 1] END
         AS label_name,
       list_transform(objects.category, lambda c:
         CASE WHEN c >= 0 AND c < len(object_names) THEN object_names[c + 1]
              WHEN c < 0 AND c >= -len(object_names) THEN object_names[c] END) AS category_name
FROM ($named_rows) r
LEFT JOIN hub_datasets d ON d.dataset_id = r.dataset_id
LEFT JOIN ($category_index_base) b ON b.dataset_id = r.dataset_id
