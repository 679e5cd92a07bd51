WITH counts AS (
  SELECT dataset_id, split, if(label >= 0 AND label < len(class_names), label, -1) AS class_id,
         count(*) AS n
  FROM hub_images JOIN hub_datasets USING (dataset_id) WHERE label_key <> '' GROUP BY ALL
),
classes AS (
  SELECT dataset_id, split, unnest(range(len(class_names))) AS class_id,
         unnest(class_names) AS class_name
  FROM (SELECT DISTINCT dataset_id, split FROM counts) JOIN hub_datasets USING (dataset_id)
)
SELECT dataset_id, split, class_id, class_name, coalesce(n, 0) AS n_images,
       coalesce(n, 0) / sum(n) OVER (PARTITION BY dataset_id, split) AS share
FROM classes FULL JOIN counts USING (dataset_id, split, class_id)
