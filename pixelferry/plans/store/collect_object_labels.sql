SELECT image_id, dataset_id,
       list({'label': label, 'bbox': bbox, 'bbox_id': bbox_id}
            ORDER BY label NULLS FIRST,
                     list_transform(bbox, lambda v: [(v IS NOT NULL)::BIGINT, coalesce(v, 0)])
                       NULLS FIRST,
                     bbox_id) AS object_labels
FROM ($object_labels) GROUP BY ALL
