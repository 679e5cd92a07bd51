WITH named AS (
  SELECT *, count(*) OVER (PARTITION BY dataset_id, type, category_display_name) AS n_labels
  FROM store_labels WHERE type IN ('IMAGE', 'OBJECT') AND category_display_name IS NOT NULL
)
SELECT dataset_id, type AS label_type, category_display_name AS label, issue_type,
       count(DISTINCT id) AS n_flagged, n_labels, count(DISTINCT id) / n_labels AS rate
FROM named JOIN ($typed_issues) USING (dataset_id, image_id)
WHERE if(type = 'IMAGE', cause IS NULL, cause = id)
GROUP BY 1, 2, 3, 4, n_labels
