SELECT dataset_id, image_uri, image_label,
       coalesce(image_issues, []) AS image_issues,
       coalesce(object_labels, [])::STRUCT(label TEXT, bbox DOUBLE[], bbox_id TEXT)[]
         AS object_labels,
       coalesce(object_issues, []) AS object_issues
FROM ($enrich_all_datasets)
