SELECT * FROM ($catalog_projection)
WHERE contains(lower(id), 'leaf')
  AND id IN (SELECT id FROM ($current_entries)
             WHERE list_contains(tags, 'task_categories:image-classification'))
