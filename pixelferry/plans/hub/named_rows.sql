SELECT *,
       if(regexp_matches(lower(image.path), '\.(jpg|jpeg|png|gif|bmp|tiff)\z'), image.path, NULL)
         AS kept_name,
       coalesce(contains(kept_name, '/') OR contains(kept_name, chr(0)) OR strlen(kept_name) > 255,
                false) AS bad_name,
       coalesce(kept_name,
                regexp_replace(md5(to_json([dataset_id, row_id::TEXT])::TEXT),
                               '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5.jpg'))
         AS filename
FROM hub_images
