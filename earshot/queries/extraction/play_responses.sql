-- Each distinct play page, with its body as JSON if it is readable.
SELECT DISTINCT listener_id, pull_id, page_no,
    make_timestamp(epoch_us(extracted_at)) AS extracted_at,
    CASE WHEN json_valid(body) THEN body::JSON END AS response
FROM play_pages
