"""Reference SQL for DuckDB, stating what the staging job and the boards return.

Each constant is a complete query over views named after the input tables
(``raw_quotes``, ``market_caps``, ...). The tests run them in DuckDB and
compare the results with the Spark jobs. They are written independently of
the Spark code: the change boards find their endpoint prices with joins
instead of the single-pass minimum and maximum used in Spark, and periods are
written as calendar predicates instead of literal ranges.

Reporting date: ``AS_OF_CTE`` defines ``params.as_of`` as the date of the latest
raw quote, the default of the jobs. Tests swap in a fixed date with
``with_as_of``.
"""

from __future__ import annotations

from quotelens.functions.location import US_STATES

_STATES = ", ".join("'" + s.replace("'", "''") + "'" for s in US_STATES)

AS_OF_CTE = "params AS (SELECT CAST(max(call_at) AS DATE) AS as_of FROM raw_quotes)"


def with_as_of(sql: str, as_of: str) -> str:
    """``sql`` with its reporting date fixed to ``as_of`` (``YYYY-MM-DD``)."""
    return sql.replace(AS_OF_CTE, f"params AS (SELECT DATE '{as_of}' AS as_of)")


def with_timestamp(sql: str, name: str, value: str) -> str:
    """``sql`` with the timestamp parameter ``name`` fixed to ``value``."""
    return sql.replace(f"/*{name}*/", f"TIMESTAMP '{value}' /*{name}*/", 1)


CAPS_CTE = """
caps_latest AS (
  SELECT ticker_symbol, market_cap FROM market_caps
  QUALIFY row_number() OVER (PARTITION BY ticker_symbol ORDER BY call_at DESC, market_cap DESC NULLS LAST) = 1
),
usable_caps AS (SELECT ticker_symbol, market_cap FROM caps_latest WHERE market_cap IS NOT NULL),
cap_total AS (SELECT sum(market_cap) AS total_cap FROM usable_caps)"""

def staged_cte(source: str, name: str = "staged") -> str:
    """CTEs staging the rows of ``source`` into ``name``; needs ``CAPS_CTE``."""
    return f"""{name}_parts AS (
  SELECT r.*, string_split(r.hq_location, ', ') AS loc_parts, replace(r.total_vol, ' ', '') AS vol_text
  FROM {source} r
),
{name} AS (
  SELECT
    r.call_at,
    date_trunc('hour', r.call_at) + to_minutes(CAST(30 * ((minute(r.call_at) + 15) // 30) AS BIGINT)) AS aprx_datetime,
    CAST(year(r.call_at) AS BIGINT) AS call_at_year,
    CAST(quarter(r.call_at) AS BIGINT) AS call_at_quarter,
    strftime(r.call_at, '%B') AS call_at_month,
    CAST((dayofyear(r.call_at) + 6 - dayofweek(r.call_at)) // 7 AS BIGINT) AS call_at_week,
    strftime(r.call_at, '%A') AS call_at_weekday,
    r.ticker_symbol, r.stock_name, r.sector, r.industry,
    r.loc_parts[1] AS hq_city,
    CASE WHEN r.loc_parts[2] IN ({_STATES}) THEN r.loc_parts[2] END AS hq_state,
    CASE WHEN r.loc_parts[2] IN ({_STATES}) THEN 'United States of America' ELSE r.loc_parts[2] END AS hq_country,
    CASE
      WHEN NOT regexp_matches(r.vol_text, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)[KM]$') THEN NULL
      WHEN r.vol_text LIKE '%K' THEN CAST(TRY_CAST(left(r.vol_text, length(r.vol_text) - 1) AS DECIMAL(38, 9)) * 1000 AS DOUBLE)
      ELSE CAST(TRY_CAST(left(r.vol_text, length(r.vol_text) - 1) AS DECIMAL(38, 9)) * 1000000 AS DOUBLE)
    END AS total_volume,
    r.price, r.change_point, r.change_percentage,
    u.market_cap,
    round(CAST(u.market_cap AS DOUBLE) / CAST(t.total_cap AS DOUBLE) * r.price, 2) AS stock_index
  FROM {name}_parts r JOIN usable_caps u ON r.ticker_symbol = u.ticker_symbol CROSS JOIN cap_total t
)"""


STAGED_QUOTES_CTE = f"""{CAPS_CTE.strip()},
{staged_cte("raw_quotes")}"""

STAGED_COLUMNS_SQL = (
    "call_at, aprx_datetime, call_at_year, call_at_quarter, call_at_month, call_at_week, "
    "call_at_weekday, ticker_symbol, stock_name, sector, industry, hq_city, hq_state, hq_country, "
    "total_volume, price, change_point, change_percentage, market_cap, stock_index"
)

# The staged quote table over all raw quotes.
STAGE_QUOTES_SQL = f"WITH {STAGED_QUOTES_CTE.strip()}\nSELECT {STAGED_COLUMNS_SQL} FROM staged"

_PERIOD_SQL = {
    "today": "CAST(call_at AS DATE) = (SELECT as_of FROM params)",
    "this_week": "CAST(call_at AS DATE) >= (SELECT as_of - CAST(isodow(as_of) - 1 AS INTEGER) FROM params) "
    "AND CAST(call_at AS DATE) < (SELECT as_of - CAST(isodow(as_of) - 1 AS INTEGER) + 7 FROM params)",
    "this_month": "date_trunc('month', call_at) = (SELECT date_trunc('month', as_of) FROM params)",
    "this_quarter": "date_trunc('quarter', call_at) = (SELECT date_trunc('quarter', as_of) FROM params)",
    "this_year": "year(call_at) = (SELECT year(as_of) FROM params)",
    "this_month_iso_year": "month(call_at) = (SELECT month(as_of) FROM params) AND isoyear(call_at) = (SELECT isoyear(as_of) FROM params)",
    "this_quarter_iso_year": "quarter(call_at) = (SELECT quarter(as_of) FROM params) AND isoyear(call_at) = (SELECT isoyear(as_of) FROM params)",
}

_WEEK_SQL = "CAST((dayofyear({t}) + 6 - dayofweek({t})) // 7 AS BIGINT)"


def _labels(measure: str, period: str, t: str) -> list[str]:
    base = period.replace("_iso_year", "")
    month = f"CAST(month({t}) AS BIGINT)" if measure == "chg" else f"strftime({t}, '%B')"
    names = {
        "today": [f"CAST({t} AS DATE) AS date"],
        "this_week": [f"CAST(year({t}) AS BIGINT) AS year", f"CAST(quarter({t}) AS BIGINT) AS quarter",
                      f"{month} AS month", f"{_WEEK_SQL.format(t=t)} AS week"],
        "this_month": [f"CAST(year({t}) AS BIGINT) AS year", f"CAST(quarter({t}) AS BIGINT) AS quarter", f"{month} AS month"],
        "this_quarter": [f"CAST(year({t}) AS BIGINT) AS year", f"CAST(quarter({t}) AS BIGINT) AS quarter"],
        "this_year": [f"CAST(year({t}) AS BIGINT) AS year"],
    }[base]
    if measure == "chg" and base == "this_year":
        names.append(f"CAST(quarter({t}) AS BIGINT) AS quarter")
    return names


def _label_names(measure: str, period: str) -> str:
    return ", ".join(x.rsplit(" AS ", 1)[1] for x in _labels(measure, period, "t"))


def _mean_sql(s: str, n: str, units: int, decimals: int) -> str:
    step = 10**decimals
    den = f"({n}) * {units // step}" if units >= step else f"({n})"
    num = f"({s})" if units >= step else f"({s}) * {step // units}"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})) AS DOUBLE) / {float(step)} END"
    )


def board_sql(measure: str, period: str) -> str:
    """DuckDB query for one board; ``period`` may carry an ``_iso_year`` suffix."""
    where = _PERIOD_SQL[period]
    key = "ticker_symbol, stock_name, industry"
    if measure in ("val", "vol"):
        if measure == "val":
            unit_expr, units, decimals, col, rank = (
                "CAST(round(stock_index * 100) AS BIGINT)", 100, 0 if period == "today" else 2, "avg_index", "stock_value_rank",
            )
        else:
            unit_expr, units, decimals, col, rank = (
                "CAST(CAST(total_volume AS DECIMAL(38, 6)) * 1000000 AS HUGEINT)", 1_000_000, 0, "avg_volume", "stock_volume_rank",
            )
        labels = ", ".join(_labels(measure, period, "t"))
        return f"""WITH {AS_OF_CTE}, {STAGED_QUOTES_CTE.strip()},
rows AS (SELECT *, {unit_expr} AS u FROM staged WHERE {where}),
agg AS (SELECT {key}, max(call_at) AS t, sum(u) AS s, count(u) AS n FROM rows GROUP BY {key}),
board AS (SELECT {labels}, {key}, {_mean_sql('s', 'n', units, decimals)} AS {col} FROM agg)
SELECT CAST(dense_rank() OVER (ORDER BY {col} DESC NULLS LAST) AS INTEGER) AS {rank}, {_label_names(measure, period)}, {key}, {col}
FROM board"""
    labels = ", ".join(_labels(measure, period, "b.t0"))
    return f"""WITH {AS_OF_CTE}, {STAGED_QUOTES_CTE.strip()},
rows AS (SELECT * FROM staged WHERE {where} AND price IS NOT NULL),
bounds AS (SELECT {key}, min(call_at) AS t0, max(call_at) AS t1 FROM rows GROUP BY {key}),
firsts AS (SELECT {key}, call_at, min(price) AS price FROM rows GROUP BY {key}, call_at),
ends AS (
  SELECT {labels}, b.ticker_symbol, b.stock_name, b.industry, f.price AS starting_price, l.price AS ending_price
  FROM bounds b
  JOIN firsts f ON f.ticker_symbol = b.ticker_symbol AND f.stock_name = b.stock_name AND f.industry = b.industry AND f.call_at = b.t0
  JOIN firsts l ON l.ticker_symbol = b.ticker_symbol AND l.stock_name = b.stock_name AND l.industry = b.industry AND l.call_at = b.t1
),
units AS (
  SELECT *,
    CAST(CAST(ending_price AS DECIMAL(24, 6)) - CAST(starting_price AS DECIMAL(24, 6)) AS DECIMAL(38, 6)) AS d,
    CAST(CAST(starting_price AS DECIMAL(24, 6)) * 1000000 AS HUGEINT) AS su,
    CAST((CAST(ending_price AS DECIMAL(24, 6)) - CAST(starting_price AS DECIMAL(24, 6))) * 1000000 AS HUGEINT) AS du
  FROM ends
),
board AS (
  SELECT *, CAST(round(d, 2) AS DOUBLE) AS point_change,
    CASE WHEN su <> 0 THEN CAST(sign(du) * sign(su) * ((2 * abs(du) * 1000 + abs(su)) // (2 * abs(su))) AS DOUBLE) / 10.0 END AS pcnt_change
  FROM units
)
SELECT CAST(dense_rank() OVER (ORDER BY pcnt_change DESC NULLS LAST) AS INTEGER) AS price_change_rank, {_label_names(measure, period)},
  {key}, starting_price, ending_price, point_change, pcnt_change
FROM board"""


_BOARD_NAMES = [f"{m}_{p}" for m in ("val", "vol", "chg") for p in ("today", "this_week", "this_month", "this_quarter", "this_year")]
_ISO_NAMES = [f"{m}_{p}_iso_year" for m in ("val", "vol", "chg") for p in ("this_month", "this_quarter")]

# One query per board: stocks ranked by mean value (val), mean volume (vol)
# or percent price change (chg) over the period containing the reporting date.
VAL_TODAY_SQL = board_sql("val", "today")
VAL_THIS_WEEK_SQL = board_sql("val", "this_week")
VAL_THIS_MONTH_SQL = board_sql("val", "this_month")
VAL_THIS_QUARTER_SQL = board_sql("val", "this_quarter")
VAL_THIS_YEAR_SQL = board_sql("val", "this_year")
VAL_THIS_MONTH_ISO_YEAR_SQL = board_sql("val", "this_month_iso_year")
VAL_THIS_QUARTER_ISO_YEAR_SQL = board_sql("val", "this_quarter_iso_year")
VOL_TODAY_SQL = board_sql("vol", "today")
VOL_THIS_WEEK_SQL = board_sql("vol", "this_week")
VOL_THIS_MONTH_SQL = board_sql("vol", "this_month")
VOL_THIS_QUARTER_SQL = board_sql("vol", "this_quarter")
VOL_THIS_YEAR_SQL = board_sql("vol", "this_year")
VOL_THIS_MONTH_ISO_YEAR_SQL = board_sql("vol", "this_month_iso_year")
VOL_THIS_QUARTER_ISO_YEAR_SQL = board_sql("vol", "this_quarter_iso_year")
CHG_TODAY_SQL = board_sql("chg", "today")
CHG_THIS_WEEK_SQL = board_sql("chg", "this_week")
CHG_THIS_MONTH_SQL = board_sql("chg", "this_month")
CHG_THIS_QUARTER_SQL = board_sql("chg", "this_quarter")
CHG_THIS_YEAR_SQL = board_sql("chg", "this_year")
CHG_THIS_MONTH_ISO_YEAR_SQL = board_sql("chg", "this_month_iso_year")
CHG_THIS_QUARTER_ISO_YEAR_SQL = board_sql("chg", "this_quarter_iso_year")

BOARD_SQL: dict[str, str] = {name: globals()[f"{name.upper()}_SQL"] for name in _BOARD_NAMES + _ISO_NAMES}


def top_sql(measure: str, n: int = 25, period: str = "this_week") -> str:
    rank = {"val": "stock_value_rank", "vol": "stock_volume_rank", "chg": "price_change_rank"}[measure]
    return f"SELECT * FROM ({board_sql(measure, period)}) WHERE {rank} <= {n}"


TOP_GAINERS_SQL = top_sql("chg")
TOP_VALUE_STOCKS_SQL = top_sql("val")
TOP_VOLUME_STOCKS_SQL = top_sql("vol")

_VOLUME_UNITS = "CAST(CAST(total_volume AS DECIMAL(38, 6)) * 1000000 AS HUGEINT)"


def sector_sql(measure: str, period: str = "this_year") -> str:
    if measure == "val":
        unit, den, col, rank = "CAST(round(stock_index * 100) AS BIGINT)", "n" if period != "today" else "n * 100", "total_index", "sector_value_rank"
        scale = 100.0 if period != "today" else 1.0
    else:
        unit, den, col, rank, scale = _VOLUME_UNITS, "n * 1000000", "total_volume", "sector_volume_rank", 1.0
    return f"""WITH {AS_OF_CTE}, {STAGED_QUOTES_CTE.strip()},
rows AS (SELECT *, {unit} AS u FROM staged WHERE {_PERIOD_SQL[period]}),
per_stock AS (SELECT sector, ticker_symbol, stock_name, industry, sum(u) AS s, count(u) AS n FROM rows GROUP BY ALL),
per_sector AS (
  SELECT sector, sum(CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + {den}) // (2 * {den})) END) AS steps, count(*) AS stocks
  FROM per_stock GROUP BY sector
),
board AS (SELECT sector, CAST(steps AS DOUBLE) / {scale} AS {col}, stocks FROM per_sector)
SELECT CAST(dense_rank() OVER (ORDER BY {col} DESC NULLS LAST) AS INTEGER) AS {rank}, sector, {col}, stocks FROM board"""


SECTOR_VALUE_SQL = sector_sql("val")
SECTOR_VOLUME_SQL = sector_sql("vol")


def busiest_sql(cols: str) -> str:
    return f"""WITH {STAGED_QUOTES_CTE.strip()},
agg AS (SELECT {cols}, sum({_VOLUME_UNITS}) AS s, count({_VOLUME_UNITS}) AS n, count(*) AS quotes FROM staged GROUP BY {cols}),
board AS (SELECT {cols}, {_mean_sql('s', 'n', 1_000_000, 0)} AS avg_volume, quotes FROM agg)
SELECT CAST(dense_rank() OVER (ORDER BY avg_volume DESC NULLS LAST) AS INTEGER) AS busiest_rank, {cols}, avg_volume, quotes FROM board"""


BUSIEST_WEEKDAY_SQL = busiest_sql("call_at_weekday")
BUSIEST_WEEK_SQL = busiest_sql("call_at_year, call_at_week")
BUSIEST_MONTH_SQL = busiest_sql("call_at_year, call_at_month")
BUSIEST_YEAR_SQL = busiest_sql("call_at_year")

AS_OF_TS_CTE = "params AS (SELECT max(call_at) AS as_of FROM raw_quotes)"

# Gainers over the 7 days ending at the latest raw quote, top 25 ranks.
TRAILING_MOVERS_SQL = f"""WITH {AS_OF_TS_CTE}, {STAGED_QUOTES_CTE.strip()},
rows AS (
  SELECT * FROM staged
  WHERE call_at > (SELECT as_of - INTERVAL 7 DAY FROM params) AND call_at <= (SELECT as_of FROM params) AND price IS NOT NULL
),
bounds AS (SELECT ticker_symbol, stock_name, industry, min(call_at) AS t0, max(call_at) AS t1 FROM rows GROUP BY ALL),
prices AS (SELECT ticker_symbol, stock_name, industry, call_at, min(price) AS price FROM rows GROUP BY ALL),
ends AS (
  SELECT b.ticker_symbol, b.stock_name, b.industry, f.price AS starting_price, l.price AS ending_price FROM bounds b
  JOIN prices f ON f.ticker_symbol = b.ticker_symbol AND f.stock_name = b.stock_name AND f.industry = b.industry AND f.call_at = b.t0
  JOIN prices l ON l.ticker_symbol = b.ticker_symbol AND l.stock_name = b.stock_name AND l.industry = b.industry AND l.call_at = b.t1
),
units AS (
  SELECT *, CAST(CAST(ending_price AS DECIMAL(24, 6)) - CAST(starting_price AS DECIMAL(24, 6)) AS DECIMAL(38, 6)) AS d,
    CAST(CAST(starting_price AS DECIMAL(24, 6)) * 1000000 AS HUGEINT) AS su,
    CAST((CAST(ending_price AS DECIMAL(24, 6)) - CAST(starting_price AS DECIMAL(24, 6))) * 1000000 AS HUGEINT) AS du
  FROM ends
),
board AS (
  SELECT ticker_symbol, stock_name, industry, starting_price, ending_price, CAST(round(d, 2) AS DOUBLE) AS point_change,
    CASE WHEN su <> 0 THEN CAST(sign(du) * sign(su) * ((2 * abs(du) * 1000 + abs(su)) // (2 * abs(su))) AS DOUBLE) / 10.0 END AS pcnt_change
  FROM units
),
ranked AS (
  SELECT CAST(dense_rank() OVER (ORDER BY pcnt_change DESC) AS INTEGER) AS mover_rank, * FROM board WHERE pcnt_change IS NOT NULL
)
SELECT * FROM ranked WHERE mover_rank <= 25"""

INDEX_LEVEL_SQL = f"""WITH {STAGED_QUOTES_CTE.strip()},
kept AS (
  SELECT aprx_datetime, ticker_symbol, stock_index FROM staged WHERE stock_index IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY aprx_datetime, ticker_symbol ORDER BY call_at DESC, stock_index ASC) = 1
)
SELECT aprx_datetime, CAST(sum(CAST(round(stock_index * 100) AS BIGINT)) AS DOUBLE) / 100.0 AS index_level, count(*) AS tickers
FROM kept GROUP BY aprx_datetime"""

_SLOT = "date_trunc('hour', call_at) + to_minutes(CAST(30 * ((minute(call_at) + 15) // 30) AS BIGINT))"

POLL_COVERAGE_SQL = f"""SELECT {_SLOT} AS aprx_datetime, count(*) AS quotes, count(DISTINCT ticker_symbol) AS tickers,
  min(call_at) AS first_call_at, max(call_at) AS last_call_at, count(*) FILTER (WHERE price IS NULL) AS null_prices
FROM raw_quotes GROUP BY 1"""

_RAW = "call_at, ticker_symbol, stock_name, sector, industry, hq_location, total_vol, price, change_point, change_percentage"

BEFORE_CLOSE_QUOTES_SQL = f"SELECT {_RAW} FROM raw_quotes WHERE hour(call_at) * 60 + minute(call_at) < 990"

DEDUPE_RAW_QUOTES_SQL = f"""SELECT {_RAW} FROM raw_quotes
QUALIFY row_number() OVER (
  PARTITION BY ticker_symbol, call_at
  ORDER BY price DESC NULLS LAST, stock_name DESC NULLS LAST, sector DESC NULLS LAST, industry DESC NULLS LAST,
    hq_location DESC NULLS LAST, total_vol DESC NULLS LAST, change_point DESC NULLS LAST, change_percentage DESC NULLS LAST
) = 1"""

_VOLUME_OK = (
    "(regexp_matches(replace(total_vol, ' ', ''), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)[KM]$') "
    "AND TRY_CAST(left(replace(total_vol, ' ', ''), length(replace(total_vol, ' ', '')) - 1) AS DECIMAL(38, 9)) IS NOT NULL)"
)

QUARANTINE_RAW_QUOTES_SQL = f"""WITH copies AS (
  SELECT *, row_number() OVER (PARTITION BY {_RAW}) AS copy_no FROM raw_quotes
),
tagged AS (
  SELECT {_RAW}, list_sort(list_filter([
    CASE WHEN hq_location IS NULL OR NOT contains(hq_location, ', ') THEN 'bad_location' END,
    CASE WHEN total_vol IS NOT NULL AND NOT {_VOLUME_OK} THEN 'bad_volume' END,
    CASE WHEN price <= 0 THEN 'nonpositive_price' END,
    CASE WHEN price IS NULL THEN 'null_price' END,
    CASE WHEN copy_no > 1 THEN 'repeat' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM copies
)
SELECT * FROM tagged WHERE len(reasons) > 0"""

_CAPS_LATEST = """caps_latest AS (
  SELECT ticker_symbol, market_cap, call_at FROM market_caps
  QUALIFY row_number() OVER (PARTITION BY ticker_symbol ORDER BY call_at DESC, market_cap DESC NULLS LAST) = 1
)"""

CAP_WEIGHTS_SQL = f"""WITH {_CAPS_LATEST},
usable AS (SELECT ticker_symbol, market_cap FROM caps_latest WHERE market_cap IS NOT NULL),
total AS (SELECT sum(market_cap) AS t FROM usable)
SELECT ticker_symbol, market_cap, CAST(market_cap AS DOUBLE) / CAST(t AS DOUBLE) AS weight FROM usable, total WHERE t <> 0"""

MISSING_CAPS_SQL = f"""WITH {_CAPS_LATEST},
quoted AS (
  SELECT ticker_symbol, count(*) AS quote_rows, min(call_at) AS first_call_at, max(call_at) AS last_call_at
  FROM raw_quotes GROUP BY ticker_symbol
)
SELECT q.ticker_symbol, q.quote_rows, q.first_call_at, q.last_call_at,
  CASE WHEN c.ticker_symbol IS NULL THEN 'no_cap_row' ELSE 'null_cap' END AS reason
FROM quoted q LEFT JOIN caps_latest c ON q.ticker_symbol = c.ticker_symbol
WHERE c.market_cap IS NULL"""

LAST_UPDATED_SQL = """SELECT 'raw_quotes' AS table_name, CAST(NULL AS VARCHAR) AS ticker_symbol, max(call_at) AS last_updated
FROM raw_quotes HAVING max(call_at) IS NOT NULL
UNION ALL SELECT 'raw_quotes', ticker_symbol, max(call_at) FROM raw_quotes WHERE ticker_symbol IS NOT NULL GROUP BY ticker_symbol
UNION ALL SELECT 'market_caps', CAST(NULL AS VARCHAR), max(call_at) FROM market_caps HAVING max(call_at) IS NOT NULL
UNION ALL SELECT 'market_caps', ticker_symbol, max(call_at) FROM market_caps WHERE ticker_symbol IS NOT NULL GROUP BY ticker_symbol"""

FRESHNESS_CHECK_SQL = """WITH events AS (
  SELECT 'raw_quotes' AS table_name, ticker_symbol, call_at FROM raw_quotes
  UNION ALL SELECT 'market_caps', ticker_symbol, call_at FROM market_caps
),
answered AS (
  SELECT r.rule_id, r.checked_at,
    (SELECT max(e.call_at) FROM events e
      WHERE e.table_name = r.target_table AND (r.ticker_symbol IS NULL OR e.ticker_symbol = r.ticker_symbol)
        AND e.call_at <= r.checked_at) AS last_updated,
    CASE WHEN regexp_matches(r.max_age, '^[0-9]+[smhdSMHD]$') THEN TRY_CAST(left(r.max_age, length(r.max_age) - 1) AS BIGINT) END AS limit_count,
    CASE WHEN regexp_matches(r.max_age, '^[0-9]+[smhdSMHD]$') THEN lower(right(r.max_age, 1)) END AS limit_unit
  FROM freshness_rules r
)
SELECT rule_id, last_updated, limit_count, limit_unit,
  CASE
    WHEN last_updated IS NULL OR limit_count IS NULL THEN NULL
    WHEN limit_unit = 'd' THEN (CAST(checked_at AS DATE) - CAST(last_updated AS DATE)) < limit_count
    ELSE (epoch_us(checked_at) - epoch_us(last_updated)) // 1000000
      < CAST(limit_count AS HUGEINT) * CASE limit_unit WHEN 's' THEN 1 WHEN 'm' THEN 60 ELSE 3600 END
  END AS is_fresh
FROM answered"""


def _board_entries(name: str) -> str:
    m = name[:3]
    rank = {"val": "stock_value_rank", "vol": "stock_volume_rank", "chg": "price_change_rank"}[m]
    col = {"val": "avg_index", "vol": "avg_volume", "chg": "pcnt_change"}[m]
    return (
        f"SELECT '{name}' AS board, {rank} AS board_rank, ticker_symbol, stock_name, industry, {col} AS measure "
        f"FROM ({BOARD_SQL[name]})"
    )


ALL_LEADERBOARDS_SQL = "\nUNION ALL\n".join(_board_entries(n) for n in _BOARD_NAMES)


def _json_number(field: str) -> str:
    path = f"'$.{field}'"
    return (
        f"CASE WHEN json_type(body, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
        f"THEN CAST(json_extract(body, {path}) AS DOUBLE) "
        f"WHEN json_type(body, {path}) = 'VARCHAR' AND regexp_full_match(json_extract_string(body, {path}), '[+-]?[0-9]+([.][0-9]+)?') "
        f"THEN CAST(json_extract_string(body, {path}) AS DOUBLE) END"
    )


_DECODABLE = "error IS NULL AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'"

# Quote replies decoded to typed fields, one row per decodable request.
DECODE_QUOTES_SQL = f"""WITH once AS (
  SELECT * FROM quote_payloads QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at) = 1
)
SELECT request_id, ticker_symbol, date_trunc('second', fetched_at) AS call_at,
  CASE WHEN json_type(body, '$.total_vol') = 'VARCHAR' THEN json_extract_string(body, '$.total_vol') END AS total_vol,
  {_json_number('price')} AS price,
  {_json_number('change_point')} AS change_point,
  {_json_number('change_percentage')} AS change_percentage
FROM once WHERE {_DECODABLE}"""

# Every decodable company-info reply as a cap lookup with a dotted symbol.
CAP_HISTORY_SQL = f"""WITH once AS (
  SELECT * FROM cap_payloads QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at) = 1
)
SELECT request_id, replace(ticker_symbol, '-', '.') AS ticker_symbol,
  CASE
    WHEN json_type(body, '$.marketCap') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.marketCap') AS BIGINT)
    WHEN json_type(body, '$.marketCap') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.marketCap'), '[0-9]+')
      THEN TRY_CAST(json_extract_string(body, '$.marketCap') AS BIGINT)
  END AS market_cap,
  fetched_at AS call_at
FROM once WHERE {_DECODABLE}"""

# The cap table as of now: each ticker's latest decodable lookup.
CAP_SNAPSHOT_SQL = f"""SELECT ticker_symbol, market_cap, call_at FROM ({CAP_HISTORY_SQL})
QUALIFY row_number() OVER (PARTITION BY ticker_symbol ORDER BY call_at DESC, request_id DESC) = 1"""

# The cap table merged with the snapshot: the snapshot's cap where it has one,
# else the current cap, else the later of the two rows.
UPSERT_MARKET_CAPS_SQL = f"""WITH cur AS (
  SELECT ticker_symbol, market_cap, call_at FROM market_caps
  QUALIFY row_number() OVER (PARTITION BY ticker_symbol ORDER BY call_at DESC, market_cap DESC NULLS LAST) = 1
),
new AS ({CAP_SNAPSHOT_SQL}),
both_sides AS (
  SELECT coalesce(n.ticker_symbol, c.ticker_symbol) AS ticker_symbol,
    n.market_cap AS n_cap, n.call_at AS n_at, n.ticker_symbol IS NOT NULL AS has_n,
    c.market_cap AS c_cap, c.call_at AS c_at, c.ticker_symbol IS NOT NULL AS has_c
  FROM new n FULL OUTER JOIN cur c ON n.ticker_symbol = c.ticker_symbol
),
pick AS (
  SELECT ticker_symbol,
    CASE WHEN n_cap IS NOT NULL THEN 'n' WHEN c_cap IS NOT NULL THEN 'c'
         WHEN NOT has_c THEN 'n' WHEN NOT has_n THEN 'c' WHEN n_at >= c_at THEN 'n' ELSE 'c' END AS side,
    n_cap, n_at, c_cap, c_at
  FROM both_sides
)
SELECT ticker_symbol, CASE side WHEN 'n' THEN n_cap ELSE c_cap END AS market_cap,
  CASE side WHEN 'n' THEN n_at ELSE c_at END AS call_at
FROM pick"""

OVERWRITE_MARKET_CAPS_SQL = CAP_SNAPSHOT_SQL

# The fifteen published board views, one row per view.
PUBLISH_LEADERBOARDS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{ns}', '{m}_{p}')"
    for m, ns in (("val", "byValue"), ("vol", "byVolume"), ("chg", "byChange"))
    for p in ("today", "this_week", "this_month", "this_quarter", "this_year")
) + ") AS views(namespace, view_name)"

# With the cap table older than a day at the current time, the refresh
# replaces it with the snapshot of every lookup made so far.
REFRESH_CAPS_IF_STALE_SQL = CAP_SNAPSHOT_SQL
