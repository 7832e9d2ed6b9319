SELECT * FROM reloaded_reviews WHERE file_name IS NOT NULL
