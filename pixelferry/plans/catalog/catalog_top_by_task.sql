SELECT substr(tag, 17) AS task,
       row_number() OVER (PARTITION BY tag
                          ORDER BY downloads DESC NULLS LAST, likes DESC NULLS LAST, id)::INT
         AS task_rank,
       id, downloads, likes, gated
FROM (SELECT *, unnest(list_distinct(tags)) AS tag FROM ($current_entries))
WHERE starts_with(tag, 'task_categories:') AND private IS NOT TRUE AND disabled IS NOT TRUE
QUALIFY task_rank <= 20
