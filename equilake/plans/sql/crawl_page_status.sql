-- Blocked flag and reason per landed page.
SELECT page_id, url, status,
  status <> 200 OR coalesce(contains(html, 'Just a moment...') OR contains(html, 'cf-browser-verification'), false) AS blocked,
  CASE WHEN status <> 200 THEN 'status'
       WHEN coalesce(contains(html, 'Just a moment...') OR contains(html, 'cf-browser-verification'), false) THEN 'challenge' END AS reason
FROM raw_pages
