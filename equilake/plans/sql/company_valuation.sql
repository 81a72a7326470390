-- Magic formula ranks, Graham number and Lynch value per company from its latest document and statements.
WITH k AS (
  SELECT ticker, statement, period_end,
    lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(item,
    '(\w) ([A-Z][a-z])', '\1_\2', 'g'), '(\w) ([A-Z][a-z])', '\1_\2', 'g'),
    '([^_])([A-Z][a-z])', '\1_\2', 'g'), '([^_])([A-Z][a-z])', '\1_\2', 'g'),
    '[^A-Za-z0-9]', '_', 'g')) AS item_key,
    CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at
  FROM statement_items),
m AS (
  SELECT ticker, statement, period_end, item_key,
    arg_max_null(value, (fetched_at, CASE WHEN value IS NULL THEN 0 ELSE 1 END, coalesce(value, 0))) AS value,
    max(fetched_at) AS fetched_at, count(DISTINCT value) >= 2 AS restated
  FROM k GROUP BY ticker, statement, period_end, item_key),
u AS (
  SELECT upper(trim(ticker)) AS ticker, fetched_at, info FROM company_info
  WHERE json_valid(info) AND json_type(info) = 'OBJECT'),
l AS (SELECT ticker, arg_max(info, (fetched_at, info)) AS info FROM u GROUP BY ticker),
doc AS (
  SELECT ticker,
  CASE WHEN json_type(info, '$.sectorKey') = 'VARCHAR' THEN json_extract_string(info, '$.sectorKey') END AS sector_key,
  CASE WHEN json_type(info, '$.currentPrice') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(info, '$.currentPrice') AS DOUBLE))
       THEN TRY_CAST(json_extract_string(info, '$.currentPrice') AS DOUBLE) END AS current_price,
  CASE WHEN json_type(info, '$.trailingEps') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(info, '$.trailingEps') AS DOUBLE))
       THEN TRY_CAST(json_extract_string(info, '$.trailingEps') AS DOUBLE) END AS trailing_eps,
  CASE WHEN json_type(info, '$.bookValue') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(info, '$.bookValue') AS DOUBLE))
       THEN TRY_CAST(json_extract_string(info, '$.bookValue') AS DOUBLE) END AS book_value,
  CASE WHEN json_type(info, '$.earningsGrowth') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(info, '$.earningsGrowth') AS DOUBLE))
       THEN TRY_CAST(json_extract_string(info, '$.earningsGrowth') AS DOUBLE) END AS earnings_growth,
  CASE WHEN json_type(info, '$.enterpriseValue') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(info, '$.enterpriseValue') AS DOUBLE))
       THEN TRY_CAST(json_extract_string(info, '$.enterpriseValue') AS DOUBLE) END AS enterprise_value
  FROM l),
s AS (
  SELECT upper(trim(ticker)) AS ticker,
    arg_max(value, period_end) FILTER (WHERE statement = 'income_statement' AND item_key = 'ebit') AS ebit,
    arg_max(value, period_end) FILTER (WHERE statement = 'balance_sheet' AND item_key = 'working_capital') AS working_capital,
    arg_max(value, period_end) FILTER (WHERE statement = 'balance_sheet' AND item_key = 'net_tangible_assets') AS net_tangible_assets
  FROM m WHERE value IS NOT NULL GROUP BY 1)
, vi AS (SELECT doc.ticker, sector_key, current_price, trailing_eps, book_value, earnings_growth, enterprise_value,
  s.ebit, s.working_capital, s.net_tangible_assets
FROM doc LEFT JOIN s ON s.ticker = doc.ticker),
mfi AS (
  SELECT ticker,
    CASE WHEN enterprise_value = 0 THEN (CASE WHEN ebit > 0 THEN 'Infinity'::DOUBLE WHEN ebit < 0 THEN '-Infinity'::DOUBLE END)
         ELSE ebit / enterprise_value END AS earnings_yield,
    CASE WHEN working_capital + net_tangible_assets = 0 THEN (CASE WHEN ebit > 0 THEN 'Infinity'::DOUBLE WHEN ebit < 0 THEN '-Infinity'::DOUBLE END)
         ELSE ebit / (working_capital + net_tangible_assets) END AS return_on_capital, sector_key
  FROM vi WHERE sector_key IS NOT NULL AND enterprise_value IS NOT NULL AND ebit IS NOT NULL
    AND working_capital IS NOT NULL AND net_tangible_assets IS NOT NULL),
r AS (
  SELECT ticker, earnings_yield, return_on_capital,
    CASE WHEN earnings_yield IS NOT NULL THEN rank() OVER (ORDER BY earnings_yield DESC NULLS LAST)
         + (count(*) OVER (PARTITION BY earnings_yield) - 1) / 2.0 END
    + CASE WHEN return_on_capital IS NOT NULL THEN rank() OVER (ORDER BY return_on_capital DESC NULLS LAST)
         + (count(*) OVER (PARTITION BY return_on_capital) - 1) / 2.0 END AS total_rank,
    CASE WHEN earnings_yield IS NOT NULL THEN rank() OVER (PARTITION BY sector_key ORDER BY earnings_yield DESC NULLS LAST)
         + (count(*) OVER (PARTITION BY sector_key, earnings_yield) - 1) / 2.0 END
    + CASE WHEN return_on_capital IS NOT NULL THEN rank() OVER (PARTITION BY sector_key ORDER BY return_on_capital DESC NULLS LAST)
         + (count(*) OVER (PARTITION BY sector_key, return_on_capital) - 1) / 2.0 END AS total_sector_rank
  FROM mfi),
v AS (
  SELECT *,
    CASE WHEN trailing_eps IS NOT NULL AND book_value IS NOT NULL AND current_price IS NOT NULL
          AND 22.5 * trailing_eps * book_value >= 0 THEN sqrt(22.5 * trailing_eps * book_value) END AS graham_number,
    CASE WHEN earnings_growth IS NOT NULL AND trailing_eps IS NOT NULL AND current_price IS NOT NULL
         THEN trailing_eps * (earnings_growth + 1) END AS peter_lynch_value
  FROM vi)
SELECT v.ticker, v.sector_key, r.earnings_yield, r.return_on_capital, r.total_rank, r.total_sector_rank, graham_number,
  CASE WHEN graham_number IS NULL THEN NULL WHEN graham_number = 0 THEN (CASE WHEN current_price > 0 THEN 'Infinity'::DOUBLE
       WHEN current_price < 0 THEN '-Infinity'::DOUBLE END) ELSE current_price / graham_number END AS current_price_graham_comparison,
  peter_lynch_value,
  CASE WHEN peter_lynch_value IS NULL THEN NULL WHEN peter_lynch_value = 0 THEN (CASE WHEN current_price > 0 THEN 'Infinity'::DOUBLE
       WHEN current_price < 0 THEN '-Infinity'::DOUBLE END) ELSE current_price / peter_lynch_value END AS current_price_lynch_comparison
FROM v LEFT JOIN r ON r.ticker = v.ticker
