SELECT row_id, dataset_id, split, image.path AS path, false AS refused
FROM hub_images JOIN hub_datasets USING (dataset_id)
QUALIFY num_images IS NULL
     OR num_images BETWEEN row_number() OVER (PARTITION BY dataset_id ORDER BY row_id)
                       AND count(*) OVER (PARTITION BY dataset_id)
UNION ALL
SELECT NULL, dataset_id, NULL, NULL, true
FROM hub_datasets d
WHERE num_images NOT BETWEEN 0 AND (SELECT count(*) FROM hub_images WHERE dataset_id = d.dataset_id)
