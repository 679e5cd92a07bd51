SELECT row_id, dataset_id, objects.category AS category, category_name
FROM ($labelled_rows) WHERE has_names
