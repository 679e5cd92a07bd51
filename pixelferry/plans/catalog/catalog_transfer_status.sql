SELECT e.id, downloads, last_modified, count(s.id) AS n_uploads,
       max(s.created_at) AS last_upload_at,
       CASE WHEN count(s.id) = 0 THEN if(count(q.dataset_id) > 0, 'queued', 'new')
            WHEN last_modified IS NULL THEN 'unknown'
            WHEN last_modified > max(s.created_at) THEN 'stale'
            ELSE 'current' END AS status
FROM ($current_entries) e
LEFT JOIN store_datasets s ON s.hub_dataset_id = e.id
LEFT JOIN hub_datasets q ON q.dataset_id = e.id
WHERE list_has_any(tags, ['task_categories:image-classification',
                          'task_categories:object-detection'])
GROUP BY e.id, downloads, last_modified
