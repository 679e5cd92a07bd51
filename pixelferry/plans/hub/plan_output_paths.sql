SELECT row_id, dataset_id,
       'saved_images/' || coalesce(nullif(save_path, ''), dataset_id) AS folder,
       folder || '.tar' AS archive_path,
       coalesce(dataset_name, string_split(folder, '/')[-1]) AS upload_name,
       folder || '/' || kept_name AS file_path,
       kept_name IS NULL AS generated, bad_name AS unsafe
FROM ($named_rows) JOIN hub_datasets USING (dataset_id)
