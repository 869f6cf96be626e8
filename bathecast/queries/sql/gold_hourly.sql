-- Weather, river and lab values per site and hour.
-- uses: sampled_site_hours
SELECT * EXCLUDE (file_id, line_no) FROM sampled_site_hours
