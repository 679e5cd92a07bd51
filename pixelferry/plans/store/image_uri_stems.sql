SELECT id, dataset_id, regexp_replace(original_uri, '(?s)^.+/([^/.]+)\..+', '\1') AS image_id,
       image_uri
FROM store_images
