SELECT image_id, dataset_id,
       list({'confidence': confidence, 'description': description,
             'duplicate_group_id': duplicate_group_id, 'issue_type': issue_type}
            ORDER BY confidence NULLS FIRST, description NULLS FIRST,
                     duplicate_group_id NULLS FIRST, issue_type) AS image_issues
FROM ($image_level_issues) GROUP BY ALL
