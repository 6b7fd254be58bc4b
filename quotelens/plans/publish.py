"""Publishing the fifteen leaderboards as catalog views.

Each board becomes a view in one of three namespaces (``byValue``,
``byVolume``, ``byChange``). A view is SQL over a staged table or over raw quotes,
so nothing is computed until it is read, and it reports on the period that
contains the reading day (``current_date()``). The SQL mirrors the DataFrame
boards of ``quotelens.operators.leaderboards``: the same exact integer
rounding, the same labels and the same (ticker, name, industry) key; the
period predicates are written on the ``call_date`` partition column as well,
so a read prunes to the period's files.
"""

from __future__ import annotations

import zlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens import schemas
from quotelens.functions.volume import VOLUME_DECIMAL, VOLUME_NUMBER, VOLUME_SUFFIXES
from quotelens.operators.leaderboards import MEASURE_COLUMNS, RANK_COLUMNS, label_names, value_decimals
from quotelens.operators.periods import PERIODS
from quotelens.plans.staging import PARTITION_COLUMN
from quotelens.sources import published

STAGING_NAMESPACE = "staging"
NAMESPACES = {"val": "byValue", "vol": "byVolume", "chg": "byChange"}

KEY_SQL = "ticker_symbol, stock_name, industry"


def _period_predicate(period: str, as_of: str) -> str:
    """Rows of the calendar ``period`` containing the date ``as_of`` (SQL)."""
    if period == "today":
        lo, hi = as_of, f"date_add({as_of}, 1)"
    elif period == "this_week":
        lo = f"date_sub({as_of}, weekday({as_of}))"
        hi = f"date_add({lo}, 7)"
    elif period == "this_month":
        lo, hi = f"trunc({as_of}, 'MM')", f"add_months(trunc({as_of}, 'MM'), 1)"
    elif period == "this_quarter":
        lo, hi = f"trunc({as_of}, 'QUARTER')", f"add_months(trunc({as_of}, 'QUARTER'), 3)"
    elif period == "this_year":
        lo, hi = f"trunc({as_of}, 'YEAR')", f"add_months(trunc({as_of}, 'YEAR'), 12)"
    else:
        raise ValueError(period)
    return (
        f"call_date >= {lo} AND call_date < {hi} "
        f"AND call_at >= CAST({lo} AS TIMESTAMP_NTZ) AND call_at < CAST({hi} AS TIMESTAMP_NTZ)"
    )


def _label_sql(name: str, ts: str, measure: str) -> str:
    if name == "date":
        return f"to_date({ts}) AS date"
    if name == "year":
        return f"CAST(year({ts}) AS BIGINT) AS year"
    if name == "quarter":
        return f"CAST(quarter({ts}) AS BIGINT) AS quarter"
    if name == "month":
        if measure == "chg":
            return f"CAST(month({ts}) AS BIGINT) AS month"
        return f"date_format({ts}, 'MMMM') AS month"
    if name == "week":
        return f"CAST(floor((dayofyear({ts}) + 7 - dayofweek({ts})) / 7) AS BIGINT) AS week"
    raise ValueError(name)


def _rounded(num: str, den: str) -> str:
    """``num / den`` rounded half away from zero, for integral num, den > 0."""
    return (
        f"CAST(sign({num}) AS DECIMAL(38,0)) * "
        f"CAST((2 * abs(CAST({num} AS DECIMAL(38,0))) + CAST({den} AS DECIMAL(38,0))) "
        f"DIV (2 * CAST({den} AS DECIMAL(38,0))) AS DECIMAL(38,0))"
    )


def staging_view_sql(raw_quotes: str, market_caps: str) -> str:
    """Spark SQL for the staged columns that boards use, from the raw quotes and caps at these paths.

    The same rows and values as ``quotelens.plans.staging.stage_quotes``.
    """
    volume = "replace(total_vol, ' ', '')"
    number = f"substring({volume}, 1, length({volume}) - 1)"
    number = f"CASE WHEN {number} RLIKE r'{VOLUME_NUMBER}' THEN try_cast({number} AS {VOLUME_DECIMAL}) END"
    scaled = " ".join(f"WHEN endswith(total_vol, '{suffix}') THEN {number} * {factor}" for suffix, factor in VOLUME_SUFFIXES.items())
    return f"""WITH latest AS (
  SELECT ticker_symbol, max(struct(call_at, market_cap)).market_cap AS market_cap
  FROM parquet.`{market_caps}` GROUP BY ticker_symbol
),
caps AS (SELECT * FROM latest WHERE market_cap IS NOT NULL)
SELECT call_at, to_date(call_at) AS call_date, ticker_symbol, stock_name, industry, price,
  CAST(CASE {scaled} END AS DOUBLE) AS total_volume,
  round(try_divide(CAST(market_cap AS DOUBLE), CAST((SELECT sum(market_cap) FROM caps) AS DOUBLE)) * price, 2) AS stock_index
FROM parquet.`{raw_quotes}` JOIN caps USING (ticker_symbol)"""


def board_view_sql(measure: str, period: str, source: str, as_of: str = "current_date()") -> str:
    """Spark SQL for one board over ``source``, a staged table or view."""
    where = _period_predicate(period, as_of)
    labels = label_names(measure, period)
    rank = RANK_COLUMNS[measure]
    col = MEASURE_COLUMNS[measure]
    label_list = ", ".join(labels)
    if measure in ("val", "vol"):
        if measure == "val":
            unit = "try_cast(round(stock_index * 100, 0) AS BIGINT)"
            decimals = value_decimals(period)
            den = "n" if decimals == 2 else "n * 100"
            scale = 100.0 if decimals == 2 else 1.0
        else:
            unit = "CAST(CAST(total_volume AS DECIMAL(38,6)) * 1000000 AS DECIMAL(38,0))"
            den, scale = "n * 1000000", 1.0
        label_cols = ", ".join(_label_sql(n, "label_at", measure) for n in labels)
        return f"""WITH agg AS (
  SELECT {KEY_SQL}, max(call_at) AS label_at, sum({unit}) AS s, count({unit}) AS n
  FROM {source} WHERE {where} GROUP BY {KEY_SQL}
),
board AS (
  SELECT {label_cols}, {KEY_SQL},
    CASE WHEN n > 0 THEN CAST({_rounded('s', den)} AS DOUBLE) / {scale} END AS {col}
  FROM agg
)
SELECT CAST(dense_rank() OVER (ORDER BY {col} DESC NULLS LAST) AS INT) AS {rank}, {label_list}, {KEY_SQL}, {col}
FROM board"""
    label_cols = ", ".join(_label_sql(n, "fst.t", measure) for n in labels)
    start = "try_cast(fst.p AS DECIMAL(24,6))"
    end = "try_cast(-lst.np AS DECIMAL(24,6))"
    return f"""WITH agg AS (
  SELECT {KEY_SQL},
    min(CASE WHEN price IS NOT NULL THEN named_struct('t', call_at, 'p', price) END) AS fst,
    max(CASE WHEN price IS NOT NULL THEN named_struct('t', call_at, 'np', -price) END) AS lst,
    count(price) AS n
  FROM {source} WHERE {where} GROUP BY {KEY_SQL}
),
units AS (
  SELECT *, CAST(({end} - {start}) * 1000000 AS DECIMAL(38,0)) AS du, CAST({start} * 1000000 AS DECIMAL(38,0)) AS su
  FROM agg WHERE n > 0
),
board AS (
  SELECT {label_cols}, {KEY_SQL}, fst.p AS starting_price, -lst.np AS ending_price,
    CAST(round({end} - {start}, 2) AS DOUBLE) AS point_change,
    CASE WHEN su <> 0 THEN CAST({_rounded('du * 1000 * sign(su)', 'abs(su)')} AS DOUBLE) / 10.0 END AS pcnt_change
  FROM units
)
SELECT CAST(dense_rank() OVER (ORDER BY pcnt_change DESC NULLS LAST) AS INT) AS {rank}, {label_list}, {KEY_SQL},
  starting_price, ending_price, point_change, pcnt_change
FROM board"""


AS_OF_SUFFIX = "_as_of"

_LABEL_TYPES = {"date": "date", "year": "bigint", "quarter": "bigint", "week": "bigint"}


def board_columns(measure: str, period: str) -> list[tuple[str, str]]:
    """Names and SQL types of a board's columns, in order."""
    labels = [
        (n, ("bigint" if measure == "chg" else "string") if n == "month" else _LABEL_TYPES[n])
        for n in label_names(measure, period)
    ]
    key = [("ticker_symbol", "string"), ("stock_name", "string"), ("industry", "string")]
    if measure == "chg":
        measures = [(c, "double") for c in ("starting_price", "ending_price", "point_change", "pcnt_change")]
    else:
        measures = [(MEASURE_COLUMNS[measure], "double")]
    return [(RANK_COLUMNS[measure], "int"), *labels, *key, *measures]


def staged_table(spark: SparkSession, target: str) -> str:
    """The catalog view of the staged table at ``target``, with the dates of its latest loads.

    Behind it is a catalog table of the loads' partitions, so queries list only the folders of the
    dates they need. Called again after a load, it registers what the load has written. After a
    merge of files it makes a new table and turns the view over to it.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {STAGING_NAMESPACE}")
    view = f"stg_quotes_{zlib.crc32(target.encode()):08x}"
    contents = published.current(spark, target) or published.Contents()
    wanted = {f"{published.LOAD_COLUMN}={load}/{part}" for load, parts in contents.loads.items() for part in parts}
    tables = sorted(r.tableName for r in spark.sql(f"SHOW TABLES IN {STAGING_NAMESPACE} LIKE '{view}_v*'").collect())
    known = {r.partition for r in spark.sql(f"SHOW PARTITIONS {STAGING_NAMESPACE}.{tables[-1]}").collect()} if tables else set()
    if not tables or known - wanted:
        known = set()
        tables.append(f"{view}_v{contents.number:012d}")
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.STAGED_QUOTES.fields)
        partitions = f"{published.LOAD_COLUMN} string, {PARTITION_COLUMN} date"
        spark.sql(f"CREATE TABLE {STAGING_NAMESPACE}.{tables[-1]} ({columns}, {partitions}) USING parquet PARTITIONED BY ({published.LOAD_COLUMN}, {PARTITION_COLUMN}) LOCATION '{target}'")
    missing = [dict(pair.split("=") for pair in part.split("/")) for part in sorted(wanted - known)]
    if missing:
        specs = " ".join("PARTITION (" + ", ".join(f"{k} = " + ("null" if v.startswith("__") else f"'{v}'") for k, v in part.items()) + ")" for part in missing)
        spark.sql(f"ALTER TABLE {STAGING_NAMESPACE}.{tables[-1]} ADD IF NOT EXISTS {specs}")
    spark.sql(f"CREATE OR REPLACE VIEW {STAGING_NAMESPACE}.{view} AS SELECT * FROM {STAGING_NAMESPACE}.{tables[-1]}")
    return f"{STAGING_NAMESPACE}.{view}"


def publish_over_raw(spark: SparkSession, raw_quotes: str, market_caps: str) -> DataFrame:
    """Publish the boards over raw quotes and caps, which are staged when a board is read."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {STAGING_NAMESPACE}")
    source = f"{STAGING_NAMESPACE}.quotes_for_boards"
    spark.sql(f"CREATE OR REPLACE VIEW {source} AS {staging_view_sql(raw_quotes, market_caps)}")
    return publish_leaderboards(spark, source)


def publish_leaderboards(spark: SparkSession, source: str) -> DataFrame:
    """Create or replace the fifteen board views over ``source``, a staged table or view (``staged_table`` names that of a folder).

    Each view reports for the reading day. Beside it, a table function
    ``<view>_as_of(as_of DATE DEFAULT current_date())`` in the same
    namespace reports for any date the reader passes; it is called after
    ``USE <namespace>``, as ``SELECT * FROM val_today_as_of(DATE'2024-01-24')``.
    Returns one row per view, as the catalog lists it: namespace,
    view_name. Nothing is computed: creating a view or function only stores
    its SQL.
    """
    listings = []
    for measure, namespace in NAMESPACES.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        names = [f"{measure}_{period}" for period in PERIODS]
        for name in names:
            view_sql = board_view_sql(measure, name[4:], source)
            spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {view_sql}")
            spark.sql(
                f"CREATE OR REPLACE FUNCTION {namespace}.{name}{AS_OF_SUFFIX}(as_of DATE DEFAULT current_date()) "
                f"RETURNS TABLE ({', '.join(f'`{n}` {t}' for n, t in board_columns(measure, name[4:]))}) "
                f"RETURN {board_view_sql(measure, name[4:], source, 'as_of')}"
            )
        shown = spark.sql(f"SHOW VIEWS IN {namespace}").where(~F.col("isTemporary") & F.col("viewName").isin(*names))
        listings.append(shown.select(F.lit(namespace).alias("namespace"), F.col("viewName").alias("view_name")))
    return reduce(DataFrame.unionByName, listings)
