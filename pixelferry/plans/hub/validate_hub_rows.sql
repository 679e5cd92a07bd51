SELECT * FROM (
  SELECT row_id, unnest([
    if(NOT is_listed, 'unknown_dataset', NULL),
    if(coalesce(octet_length(image.bytes), 0) = 0, 'no_bytes', NULL),
    if(bad_name, 'bad_name', NULL),
    if(wants_classes AND label_name IS NULL, 'bad_label', NULL),
    if(wants_boxes AND NOT has_names, 'no_names', NULL),
    if(wants_boxes AND (objects.bbox IS NULL OR objects.category IS NULL), 'no_objects', NULL),
    if(wants_boxes AND len(objects.bbox) <> len(objects.category), 'unequal_lists', NULL),
    if(wants_boxes AND len(list_filter(objects.bbox,
         lambda b: (len(b) = 4 AND list_count(b) = 4) IS NOT TRUE)) > 0, 'bad_box', NULL),
    if(has_names AND list_count(category_name) < len(category_name), 'bad_category', NULL)
  ]) AS fault, dataset_id, split
  FROM ($labelled_rows)
) WHERE fault IS NOT NULL
