SELECT tag, if(contains(tag, ':'), split_part(tag, ':', 1), NULL) AS facet,
       regexp_replace(tag, '^[^:]*:', '') AS facet_value, count(*) AS n_datasets,
       count(*) FILTER (list_contains(tags, 'task_categories:image-classification'))
         AS n_classification,
       sum(coalesce(downloads, 0))::BIGINT AS total_downloads
FROM (SELECT *, unnest(list_distinct(tags)) AS tag FROM ($current_entries))
GROUP BY tag
