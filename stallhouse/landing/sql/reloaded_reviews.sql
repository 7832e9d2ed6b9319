SELECT cells[1] AS review_id, cells[2] AS order_id, cells[3]::INTEGER AS review_score, cells[4] AS review_comment_title,
       cells[5] AS review_comment_message, cells[6]::TIMESTAMP AS review_creation_date,
       cells[7]::TIMESTAMP AS review_answer_timestamp, file_name, partition_key AS partition_month
FROM reloaded_rows
WHERE table_name = 'reviews'
