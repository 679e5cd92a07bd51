SELECT search_no, id, downloads, likes, list_aggregate(tags, 'string_agg', ', ') AS tags
FROM ($current_entries)
JOIN (VALUES (1, 'task_categories:image-classification', NULL),
             (2, 'task_categories:object-detection', 'HARBOR'),
             (3, 'modality:image', '_'),
             (4, NULL, 'reef'),
             (5, 'task_categories:image-segmentation', '-lab/'),
             (6, 'modality:image', '.')) searches(search_no, tag, term)
  ON (tag IS NULL OR list_contains(tags, tag))
 AND (term IS NULL OR contains(lower(id), lower(term)))
