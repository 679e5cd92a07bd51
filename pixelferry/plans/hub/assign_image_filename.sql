SELECT row_id, dataset_id, kept_name, filename FROM ($named_rows)
