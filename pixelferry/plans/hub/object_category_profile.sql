SELECT dataset_id, category, name AS category_name, count(*) AS n_boxes,
       count(DISTINCT row_id) AS n_images, max(in_image) AS max_per_image,
       avg(box[3]) AS mean_width, avg(box[4]) AS mean_height, avg(box[3] * box[4]) AS mean_area
FROM (SELECT dataset_id, row_id, category, name, box,
             count(*) OVER (PARTITION BY row_id, category) AS in_image
      FROM ($paired_boxes)
      WHERE category IS NOT NULL AND len(box) = 4
        AND len(list_filter(box, lambda v: isfinite(v))) = 4)
GROUP BY dataset_id, category, name
