-- Profile and statistics entries of every usable company document, typed by JSON kind.
WITH u AS (
  SELECT upper(trim(ticker)) AS ticker, fetched_at, max(info) AS info FROM company_info
  WHERE json_valid(info) AND json_type(info) = 'OBJECT' GROUP BY 1, 2),
e AS (
  SELECT ticker, fetched_at, info, unnest(json_keys(info)) AS raw_key, generate_subscripts(json_keys(info), 1) AS pos FROM u),
t AS (
  SELECT ticker, fetched_at, pos,
    lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(raw_key,
    '(\w) ([A-Z][a-z])', '\1_\2', 'g'), '(\w) ([A-Z][a-z])', '\1_\2', 'g'),
    '([^_])([A-Z][a-z])', '\1_\2', 'g'), '([^_])([A-Z][a-z])', '\1_\2', 'g'),
    '[^A-Za-z0-9]', '_', 'g')) AS key,
    json_type(info, '$."' || raw_key || '"') AS jt,
    json_extract_string(info, '$."' || raw_key || '"') AS js
  FROM e),
k AS (
  SELECT ticker, fetched_at, key, arg_max(jt, pos) AS jt, arg_max_null(js, pos) AS js FROM t GROUP BY ALL)
SELECT ticker, fetched_at,
  CASE WHEN key IN ('symbol', 'short_name', 'long_name', 'uuid', 'address1', 'address2', 'fax', 'city', 'state', 'zip',
    'country', 'phone', 'website', 'industry', 'industry_key', 'industry_disp', 'sector', 'sector_key', 'sector_disp',
    'long_business_summary', 'full_time_employees', 'ir_website', 'company_officers') THEN 'profile' ELSE 'statistics' END AS section,
  key,
  CASE WHEN jt = 'VARCHAR' THEN 'string' WHEN jt IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN 'number'
       WHEN jt = 'BOOLEAN' THEN 'boolean' WHEN jt = 'NULL' THEN 'null' WHEN jt = 'ARRAY' THEN 'array' ELSE 'object' END AS kind,
  CASE WHEN jt IN ('VARCHAR', 'BOOLEAN') THEN js END AS text_value,
  CASE WHEN jt IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND NOT isnan(TRY_CAST(js AS DOUBLE)) THEN TRY_CAST(js AS DOUBLE) END AS num_value
FROM k
