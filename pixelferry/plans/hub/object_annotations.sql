SELECT row_id, dataset_id, (place - 1)::INT AS box_index, filename,
       box[1] AS col_x, box[2] AS row_y, box[3] AS width, box[4] AS height, name AS label
FROM ($paired_boxes)
WHERE wants_boxes AND NOT bad_name AND list_count(category_name) = len(category_name)
QUALIFY bool_and((len(box) = 4 AND list_count(box) = 4) IS TRUE) OVER (PARTITION BY row_id)
