SELECT row_id, dataset_id, label, label_name FROM ($labelled_rows) WHERE wants_classes
