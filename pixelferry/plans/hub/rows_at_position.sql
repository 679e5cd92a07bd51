SELECT dataset_id, requested::BIGINT AS requested, row_id, split, image.path AS path, label,
       len(objects.bbox)::INT AS n_boxes
FROM (SELECT *, unnest([row_number() OVER (PARTITION BY dataset_id ORDER BY row_id) - 1,
                        -row_number() OVER (PARTITION BY dataset_id ORDER BY row_id DESC)])
                  AS requested
      FROM hub_images)
WHERE requested IN (0, 11, 1000, -1)
