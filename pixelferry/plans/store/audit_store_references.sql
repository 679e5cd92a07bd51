WITH faults AS (
  SELECT dataset_id, 'image_unknown_dataset' AS fault
  FROM store_images WHERE dataset_id NOT IN (SELECT id FROM store_datasets)
  UNION ALL
  SELECT l.dataset_id, unnest([
    if(i.id IS NULL, 'label_no_image', NULL),
    if(i.dataset_id <> l.dataset_id, 'label_other_dataset', NULL),
    if(l.type NOT IN ('IMAGE', 'OBJECT'), 'label_other_type', NULL),
    if(l.type = 'OBJECT' AND (len(bounding_box) = 4 AND list_count(bounding_box) = 4) IS NOT TRUE,
       'label_bad_box', NULL)])
  FROM store_labels l LEFT JOIN store_images i ON i.id = l.image_id
  UNION ALL
  SELECT s.dataset_id, unnest([
    if(i.id IS NULL, 'issue_no_image', NULL),
    if(i.dataset_id <> s.dataset_id, 'issue_other_dataset', NULL),
    if(t.id IS NULL, 'issue_unknown_type', NULL),
    if(s.cause IS NOT NULL AND b.bbox_id IS NULL, 'issue_no_box', NULL),
    if(b.image_id <> s.image_id, 'issue_foreign_box', NULL)])
  FROM store_image_issues s
  LEFT JOIN store_images i ON i.id = s.image_id
  LEFT JOIN store_issue_type t ON t.id = s.type_id
  LEFT JOIN ($object_labels) b ON b.bbox_id = s.cause
)
SELECT dataset_id, fault, count(*) AS n_rows FROM faults WHERE fault IS NOT NULL GROUP BY ALL
