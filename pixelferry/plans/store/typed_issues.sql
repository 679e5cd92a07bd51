SELECT i.*, t.name AS issue_type
FROM store_image_issues i JOIN store_issue_type t ON t.id = i.type_id
