SELECT dataset_id, issue_type,
       row_number() OVER (PARTITION BY dataset_id, issue_type
                          ORDER BY surest DESC, n_issues DESC, image_id)::INT AS review_rank,
       image_id, image_uri, surest AS confidence, n_issues
FROM (SELECT dataset_id, issue_type, image_id, image_uri,
             max(confidence) AS surest, count(*) AS n_issues
      FROM ($issues_of_stored_images) WHERE isfinite(confidence) GROUP BY ALL)
QUALIFY review_rank <= 10
