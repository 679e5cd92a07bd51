WITH uploads AS (
    SELECT hub_dataset_id AS dataset_id, first(id ORDER BY created_at DESC, id DESC) AS store_dataset_id
    FROM store_datasets GROUP BY ALL
), stored AS (
    SELECT dataset_id AS store_dataset_id, string_split(original_uri, '/')[-1] AS path,
           count(*) AS n_images, min(id) AS id
    FROM store_images GROUP BY ALL
), lists AS (
    SELECT dataset_id AS store_dataset_id, image_id AS id,
           list({confidence: confidence, description: description, duplicate_group_id: issue_subject_id,
                 issue_type: name, bbox_id: cause}
                ORDER BY confidence NULLS FIRST, description NULLS FIRST, issue_subject_id NULLS FIRST,
                         name, cause NULLS FIRST) AS found
    FROM store_image_issues JOIN store_issue_type t ON t.id = type_id GROUP BY dataset_id, image_id
), named AS (
    SELECT *, image.path AS path, count(*) OVER (PARTITION BY dataset_id, image.path) AS n_rows
    FROM hub_images
)
SELECT row_id, dataset_id, split, store_dataset_id,
       CASE WHEN store_dataset_id IS NULL THEN 'not_uploaded'
            WHEN regexp_matches(path, '(?i)\.(jpg|jpeg|png|gif|bmp|tiff)\z') IS NOT TRUE THEN 'unnamed'
            WHEN n_images IS NULL THEN 'missing'
            WHEN n_images > 1 OR n_rows > 1 THEN 'ambiguous'
            ELSE 'matched' END AS status,
       CASE WHEN status = 'matched' THEN id END AS image_id,
       CASE WHEN status = 'matched' THEN coalesce(found, []) END AS issues
FROM named
LEFT JOIN uploads USING (dataset_id)
LEFT JOIN stored USING (store_dataset_id, path)
LEFT JOIN lists USING (store_dataset_id, id)
