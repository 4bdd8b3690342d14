SELECT DISTINCT library_id, user_id FROM loans WHERE library_id IS NOT NULL AND user_id IS NOT NULL
