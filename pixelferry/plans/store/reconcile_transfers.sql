WITH hub AS (
  SELECT dataset_id,
         if(regexp_matches(lower(image.path), '\.(jpg|jpeg|png|gif|bmp|tiff)\z'), image.path, NULL)
           AS name
  FROM hub_images
),
names AS (
  SELECT d.id, h.name, 1 AS sent, 0 AS kept
  FROM store_datasets d JOIN hub h ON h.dataset_id = d.hub_dataset_id
  UNION ALL
  SELECT dataset_id, string_split(original_uri, '/')[-1], 0, 1 FROM store_images
),
per_name AS (
  SELECT id, name, sum(sent) AS n_out, sum(kept) AS n_in,
         name IS NOT NULL AND sum(sent) > 0 AS was_sent
  FROM names GROUP BY id, name
)
SELECT d.id AS dataset_id, hub_dataset_id,
       count(*) FILTER (was_sent) AS n_sent,
       coalesce(sum(n_out) FILTER (p.name IS NULL), 0)::BIGINT AS n_unnamed,
       coalesce(sum(n_in), 0)::BIGINT AS n_stored,
       count(*) FILTER (was_sent AND n_in > 0) AS n_arrived,
       count(*) FILTER (was_sent AND n_in > 1) AS n_doubled,
       count(*) FILTER (was_sent AND n_in = 0) AS n_missing,
       coalesce(sum(n_in) FILTER (NOT was_sent), 0)::BIGINT AS n_other
FROM store_datasets d LEFT JOIN per_name p ON p.id = d.id
WHERE hub_dataset_id IS NOT NULL GROUP BY d.id, hub_dataset_id
