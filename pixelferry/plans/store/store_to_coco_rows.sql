WITH images AS (SELECT dataset_id, id AS image_id FROM store_images),
boxes AS (
  SELECT image_id, bbox_id, bbox::DOUBLE[] AS box,
         dense_rank() OVER (PARTITION BY dataset_id ORDER BY label) - 1 AS place
  FROM ($object_labels) JOIN images USING (dataset_id, image_id)
  WHERE label IS NOT NULL AND len(bbox) = 4 AND list_count(bbox) = 4
),
lists AS (
  SELECT image_id, list(bbox_id ORDER BY bbox_id) AS ids, list(box ORDER BY bbox_id) AS bboxes,
         list(box[3] * box[4] ORDER BY bbox_id) AS areas, list(place ORDER BY bbox_id) AS places
  FROM boxes GROUP BY image_id
)
SELECT image_id, dataset_id, coalesce(ids, []) AS bbox_id, coalesce(bboxes, []) AS bbox,
       coalesce(areas, []) AS area, coalesce(places, []) AS category
FROM images LEFT JOIN lists USING (image_id)
