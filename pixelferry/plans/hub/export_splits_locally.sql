SELECT row_id, dataset_id, split, name AS image_filename, label,
       coalesce(fault, if(row_id = max(row_id) OVER (PARTITION BY dataset_id, name, fault),
                          'saved', 'overwritten')) AS status,
       if(status = 'saved', md5(image.bytes), NULL) AS file_md5
FROM (
  SELECT *, image.path AS name,
         CASE WHEN name IS NULL OR name IN ('', '.', '..') OR contains(name, '/')
                   OR contains(name, chr(0)) OR strlen(name) > 255 THEN 'bad_name'
              WHEN coalesce(octet_length(image.bytes), 0) = 0 THEN 'no_bytes' END AS fault
  FROM hub_images
)
