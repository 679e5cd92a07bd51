SELECT * EXCLUDE (listed_at) REPLACE (list_aggregate(tags, 'string_agg', ', ') AS tags)
FROM ($current_entries)
