SELECT dataset_id, if(cause IS NULL, 'image', 'object') AS issue_level, issue_type,
       count(*) AS n_issues, count(DISTINCT image_id) AS n_images,
       count(DISTINCT image_id) / any_value(size) AS image_share,
       avg(confidence) FILTER (isfinite(confidence)) AS mean_confidence,
       max(confidence) FILTER (isfinite(confidence)) AS max_confidence
FROM ($issues_of_stored_images)
JOIN (SELECT dataset_id, count(*) AS size FROM store_images GROUP BY ALL) USING (dataset_id)
GROUP BY 1, 2, 3
