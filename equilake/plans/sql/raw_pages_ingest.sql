-- One chosen fetch per URL and snapshot: the latest 'ok' fetch, else the latest of any state.
WITH t AS (
  SELECT *,
    CASE WHEN status <> 200 OR coalesce(contains(html, 'Just a moment...') OR contains(html, 'cf-browser-verification'), false)
           THEN 'blocked'
         WHEN html IS NULL OR regexp_replace(html, '\s', '', 'g') = '' THEN 'empty'
         ELSE 'ok' END AS state,
    CASE WHEN ends_with(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), 'screener.ashx') THEN 'screener'
         WHEN regexp_full_match(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '/stock/[^/]+/summary')
           THEN 'summary' ELSE 'other' END AS kind
  FROM raw_pages),
c AS (
  SELECT url, snapshot_date, any_value(kind) AS kind,
    arg_max((page_id, fetched_at, status, state), (state = 'ok', fetched_at, page_id)) AS w,
    count(*)::INTEGER AS n_fetches
  FROM t GROUP BY url, snapshot_date)
SELECT url, snapshot_date, kind, w[1] AS page_id, w[2] AS fetched_at, w[3] AS status, w[4] AS state, n_fetches FROM c
