WITH facts AS (
  SELECT dataset_id, image_id, type AS kind, created_at
  FROM store_labels WHERE type IN ('IMAGE', 'OBJECT')
  UNION ALL
  SELECT dataset_id, image_id, if(cause IS NULL, 'image issue', 'object issue'), created_at
  FROM ($typed_issues)
)
SELECT i.id AS image_id, i.dataset_id,
       CASE WHEN i.created_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 'inserted'
            WHEN max(f.created_at) >= TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 'updated'
            ELSE 'unchanged' END AS change_kind,
       greatest(1, count(*) FILTER (kind = 'IMAGE')) AS n_rows,
       count(*) FILTER (kind = 'OBJECT') AS n_boxes,
       count(*) FILTER (kind = 'image issue') AS n_image_issues,
       count(*) FILTER (kind = 'object issue') AS n_object_issues
FROM store_images i LEFT JOIN facts f ON f.image_id = i.id AND f.dataset_id = i.dataset_id
GROUP BY i.id, i.dataset_id, i.created_at
