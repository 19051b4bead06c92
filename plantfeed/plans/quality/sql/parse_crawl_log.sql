SELECT line_id, stage IS NOT NULL AS well_formed, source, logged_at, kind, plant, stage, message
FROM crawl_log LEFT JOIN log_records USING (line_id)
