SELECT row_id, dataset_id, filename, label_name AS label
FROM ($labelled_rows) WHERE wants_classes AND NOT bad_name AND label_name IS NOT NULL
