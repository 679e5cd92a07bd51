SELECT image_id, dataset_id, image_uri, count(*) AS n_rows,
       list_sort(list_distinct(list(image_label))) AS labels,
       count(DISTINCT image_label) > 1 AS conflicting
FROM ($image_labels)
JOIN (SELECT dataset_id, id AS image_id, image_uri FROM store_images) USING (dataset_id, image_id)
GROUP BY ALL HAVING count(*) > 1
