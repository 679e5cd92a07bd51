SELECT dataset_id, suffix, content_format, count(*) AS n_images,
       sum(coalesce(octet_length(image.bytes), 0))::BIGINT AS total_bytes,
       CASE WHEN suffix = 'other' THEN 'renamed' WHEN suffix IN ('jpg', 'jpeg') THEN 'fitting'
            ELSE 'misleading' END AS after_export
FROM (
  SELECT *, coalesce(lower(string_split(kept_name, '.')[-1]), 'other') AS suffix,
         left(hex(image.bytes), 8) AS head,
         CASE WHEN head LIKE 'FFD8FF%' THEN 'jpeg' WHEN head = '89504E47' THEN 'png'
              WHEN head = '47494638' THEN 'gif' WHEN head LIKE '424D%' THEN 'bmp'
              WHEN head IN ('49492A00', '4D4D002A') THEN 'tiff' ELSE 'unknown' END AS content_format
  FROM ($named_rows)
)
GROUP BY dataset_id, suffix, content_format
