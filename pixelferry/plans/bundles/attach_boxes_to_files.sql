SELECT folder, filename, count(*) AS n_boxes,
       list({'x1': col_x, 'y1': row_y, 'x2': col_x + width, 'y2': row_y + height,
             'caption_y': row_y - 10, 'label': label}
            ORDER BY col_x NULLS FIRST, row_y NULLS FIRST, col_x + width NULLS FIRST,
                     row_y + height NULLS FIRST, label NULLS FIRST) AS boxes,
       count(content) > 0 AS file_found, any_value(octet_length(content)) AS n_bytes
FROM saved_boxes LEFT JOIN saved_files USING (folder, filename)
GROUP BY folder, filename
