SELECT * EXCLUDE (dataset_id, image_id)
FROM ($enrich_all_datasets)
WHERE dataset_id = (SELECT dataset_id FROM store_images
                    GROUP BY dataset_id ORDER BY count(*) DESC, dataset_id LIMIT 1)
