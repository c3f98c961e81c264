-- uses: play_items, scan_play_pages
SELECT play_items.*
FROM play_items
JOIN scan_play_pages USING (listener_id, pull_id, page_no)
WHERE accepted
