SELECT dataset_id, kept_name AS filename, count(*) AS n_rows, count(DISTINCT split) AS n_splits,
       count(DISTINCT image.bytes) AS n_contents, count(DISTINCT label) AS n_labels,
       max(row_id) AS last_row_id, n_contents > 1 AS loses_content
FROM ($named_rows) WHERE kept_name IS NOT NULL
GROUP BY dataset_id, kept_name HAVING count(*) > 1
