-- Every page keyed by the request its URL encodes: screener view, filters, order and offset, or summary ticker.
WITH u AS (
  SELECT page_id,
    regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path,
    string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&') AS pairs
  FROM raw_pages),
q AS (
  SELECT page_id, path,
    list_transform(pairs, lambda p: {'k': url_decode(replace(regexp_extract(p, '^([^=]*)', 1), '+', ' ')),
                                'v': url_decode(replace(regexp_extract(p, '^[^=]*=?(.*)$', 1), '+', ' '))}) AS kv
  FROM u),
r AS (
  SELECT page_id,
    CASE WHEN ends_with(path, 'screener.ashx') THEN 'screener'
         WHEN regexp_full_match(path, '/stock/[^/]+/summary') THEN 'summary' ELSE 'other' END AS kind,
    list_filter(kv, lambda x: x.k = 'v' AND x.v <> '')[1].v AS v,
    list_filter(kv, lambda x: x.k = 'f' AND x.v <> '')[1].v AS f,
    list_filter(kv, lambda x: x.k = 'o' AND x.v <> '')[1].v AS o,
    list_filter(kv, lambda x: x.k = 'r' AND x.v <> '')[1].v AS r,
    upper(regexp_extract(path, '^/stock/([^/]+)/summary$', 1)) AS t
  FROM q)
SELECT page_id, kind,
  CASE WHEN kind = 'screener' THEN TRY_CAST(v AS INTEGER) END AS view,
  CASE WHEN kind = 'screener' THEN f END AS filters,
  CASE WHEN kind = 'screener' THEN coalesce(o, '-roa') END AS order_by,
  CASE WHEN kind = 'screener' THEN (CASE WHEN r IS NULL THEN 0 ELSE TRY_CAST(r AS INTEGER) END) END AS page_offset,
  CASE WHEN kind = 'summary' THEN t END AS ticker,
  CASE WHEN kind = 'screener' THEN f IS NOT NULL AND TRY_CAST(v AS INTEGER) IS NOT NULL
                                   AND (r IS NULL OR TRY_CAST(r AS INTEGER) IS NOT NULL)
       WHEN kind = 'summary' THEN true ELSE false END AS valid
FROM r
