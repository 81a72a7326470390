-- Fetches, blocked and challenged counts and blocked share per snapshot, page kind and host.
WITH p AS (
  SELECT snapshot_date,
    CASE WHEN ends_with(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), 'screener.ashx') THEN 'screener'
         WHEN regexp_matches(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '^/stock/[^/]+/summary$') THEN 'summary'
         ELSE 'other' END AS kind,
    lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^/?#:]*)', 1)) AS host,
    status <> 200 AS refused,
    coalesce(contains(html, 'Just a moment...') OR contains(html, 'cf-browser-verification'), false) AS challenge
  FROM raw_pages)
SELECT snapshot_date, kind, host, count(*) AS fetches, count(*) FILTER (WHERE refused OR challenge) AS blocked,
  count(*) FILTER (WHERE NOT refused AND challenge) AS challenged,
  (count(*) FILTER (WHERE refused OR challenge)) / count(*) AS blocked_share
FROM p GROUP BY ALL
