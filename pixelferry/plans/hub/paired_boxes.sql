SELECT *, objects.bbox[place] AS box, objects.category[place] AS category,
       category_name[place] AS name
FROM (SELECT *, unnest(generate_series(1, least(len(objects.bbox), len(objects.category)))) AS place
      FROM ($labelled_rows)
      WHERE has_names AND objects.bbox IS NOT NULL AND objects.category IS NOT NULL)
