SELECT s.*, i.image_uri
FROM ($typed_issues) s JOIN store_images i ON i.id = s.image_id AND i.dataset_id = s.dataset_id
