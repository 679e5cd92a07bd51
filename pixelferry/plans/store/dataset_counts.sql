WITH ids AS (
  SELECT id FROM store_datasets UNION SELECT dataset_id FROM store_images
  UNION SELECT dataset_id FROM store_labels UNION SELECT dataset_id FROM store_image_issues
)
SELECT d.id AS dataset_id,
       (SELECT count(*) FROM store_images x WHERE x.dataset_id = d.id) AS n_images,
       (SELECT count(*) FROM ($image_labels) x WHERE x.dataset_id = d.id) AS n_image_labels,
       (SELECT count(*) FROM ($object_labels) x WHERE x.dataset_id = d.id) AS n_object_labels,
       (SELECT count(DISTINCT image_id) FROM ($image_level_issues) x WHERE x.dataset_id = d.id)
         AS n_images_with_image_issues,
       (SELECT count(DISTINCT image_id) FROM ($object_level_issues) x WHERE x.dataset_id = d.id)
         AS n_images_with_object_issues
FROM ids d
