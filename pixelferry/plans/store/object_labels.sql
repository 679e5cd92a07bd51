SELECT image_id, dataset_id, category_display_name AS label, bounding_box AS bbox, id AS bbox_id
FROM store_labels WHERE type = 'OBJECT'
