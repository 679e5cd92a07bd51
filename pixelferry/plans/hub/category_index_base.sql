SELECT dataset_id, count(category) AS n_ids, count(DISTINCT category) AS n_distinct,
       min(category) AS min_id, max(category) AS max_id,
       CASE WHEN bool_or(category = 0) THEN 'zero'
            WHEN min_id = 1 AND max_id = n_distinct THEN 'one'
            ELSE 'unclear' END AS index_base,
       index_base = 'one' AS one_indexed
FROM hub_datasets
LEFT JOIN (SELECT dataset_id, unnest(objects.category) AS category FROM hub_images)
  USING (dataset_id)
GROUP BY dataset_id
