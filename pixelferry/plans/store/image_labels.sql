SELECT image_id, dataset_id, category_display_name AS image_label
FROM store_labels WHERE type = 'IMAGE'
