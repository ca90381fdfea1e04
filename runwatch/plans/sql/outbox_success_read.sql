-- The valid completion messages.
SELECT file_path, emails, caption, day, sent_time FROM sent_notices
