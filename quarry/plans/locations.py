"""Location ingestion from fetched pages of a paged JSON API.

Every fetch of a page is one row (``fetch_id, page, fetched_at, status,
body``). A fetch is usable when its status is 200 and its body parses with a
``results`` array; every result element is one version of a location. The
current version of a location id is the one from the latest fetch
(``fetched_at``, then ``fetch_id``).

Versions are reduced per id with ``max_by`` (a partial aggregate), so an id
fetched very often never lands whole in one task. Loaded rows go to a
:class:`~quarry.sources.tables.BatchTable` that takes the latest fetch of each id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import top_k
from quarry.session import scratch_path
from quarry.sources.files import read_table
from quarry.sources.tables import BatchTable, EmptyBatchError, latest_by_key

LOCATION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("dimension", T.StringType()),
    # Only the number of residents is used: the list is kept as raw JSON text
    # and counted, instead of materialising every resident URL.
    T.StructField("residents", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("created", T.StringType()),
])
PAGE_SCHEMA = T.StructType([
    T.StructField("info", T.StructType([
        T.StructField("count", T.LongType()), T.StructField("pages", T.LongType()),
        T.StructField("next", T.StringType()), T.StructField("prev", T.StringType())])),
    T.StructField("results", T.ArrayType(LOCATION_SCHEMA)),
])
# The upsert target: id as text, three attributes, resident count.
TARGET_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("resident_cnt", T.IntegerType()),
])
# Stored rows also remember which fetch produced them, so that newer ones win;
# fetch times are kept without a time zone, as stored.
TRACKED_SCHEMA = T.StructType(TARGET_SCHEMA.fields + [
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("fetch_id", T.LongType()),
])


def classify_fetches(pages: DataFrame) -> DataFrame:
    """Parse each body once; add ``doc`` and ``reason`` (NULL when usable).

    The body is parsed as the only element of a list: text after its end, or a
    second value, then makes it unusable instead of being ignored.
    """
    found = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(PAGE_SCHEMA),
                        {"allowSingleQuotes": "false"})
    parsed = pages.withColumn("doc", found).withColumn(
        "doc", F.when(F.size("doc") == 1, F.get("doc", F.lit(0))))
    reason = (F.when(F.col("status") != 200, F.lit("http_status"))
              .when(F.col("doc.results").isNull(), F.lit("unparsable")))
    return parsed.withColumn("reason", reason)


def unusable_fetches(pages: DataFrame) -> DataFrame:
    """Fetches that cannot be used, with the reason."""
    return (classify_fetches(pages).where(F.col("reason").isNotNull())
            .select("fetch_id", "page", "fetched_at", "status", "reason"))


def failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page fetches that could not be used, with the reason."""
    return unusable_fetches(read_table(spark, data_dir, "location_pages"))


FAILED_PAGES_SQL = """
SELECT fetch_id, page, fetched_at, status,
       CASE WHEN status <> 200 THEN 'http_status' ELSE 'unparsable' END AS reason
FROM location_pages
WHERE status <> 200 OR NOT coalesce(json_valid(body), false)
   OR coalesce(json_type(body, '$.results'), 'NULL') <> 'ARRAY'
"""


def fetched_locations(pages: DataFrame) -> DataFrame:
    """One row per result element with an id of a usable fetch, with its page position."""
    usable = classify_fetches(pages).where(F.col("reason").isNull())
    return usable.select(
        "fetch_id", "page", "fetched_at",
        F.posexplode("doc.results").alias("position", "loc")).where("loc.id IS NOT NULL").select(
        "fetch_id", "page", "fetched_at", "position", "loc.*").withColumn(
        "resident_cnt", F.coalesce(F.json_array_length("residents"), F.lit(0)).cast("int")).drop(
        "residents")


def current_locations(pages: DataFrame) -> DataFrame:
    """The latest version of every location id."""
    return latest_by_key(fetched_locations(pages), "id",
                         [F.col("fetched_at"), F.col("fetch_id")])


def snapshot(pages: DataFrame) -> DataFrame:
    """The current version of every location with its fetch time."""
    return current_locations(pages).select("id", "name", "type", "dimension", "url", "created",
                                           "resident_cnt", "fetched_at")


def location_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every location from all usable fetches, one row per id."""
    return snapshot(read_table(spark, data_dir, "location_pages"))


_VERSIONS_SQL = """
usable AS (
  SELECT fetch_id, page, fetched_at, body FROM location_pages
  WHERE status = 200 AND coalesce(json_valid(body), false)
    AND json_type(body, '$.results') = 'ARRAY'),
versions AS (
  SELECT fetch_id, page, fetched_at, r.pos - 1 AS position,
         CAST(json_extract(r.elem, '$.id') AS BIGINT) AS id,
         json_extract_string(r.elem, '$.name') AS name,
         json_extract_string(r.elem, '$.type') AS type,
         json_extract_string(r.elem, '$.dimension') AS dimension,
         json_extract_string(r.elem, '$.url') AS url,
         json_extract_string(r.elem, '$.created') AS created,
         CAST(coalesce(json_array_length(r.elem, '$.residents'), 0) AS INTEGER) AS resident_cnt
  FROM usable,
       LATERAL (SELECT unnest(json_extract(body, '$.results[*]')) AS elem,
                       generate_subscripts(json_extract(body, '$.results[*]'), 1) AS pos) r),
current AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1)
"""

LOCATION_SNAPSHOT_SQL = f"""
WITH {_VERSIONS_SQL}
SELECT id, name, type, dimension, url, created, resident_cnt, fetched_at FROM current
"""


def to_target_rows(locations: DataFrame) -> DataFrame:
    """Rows in the target's shape: id as decimal text."""
    return locations.select(F.col("id").cast("string").alias("id"), "name", "type",
                            "dimension", "resident_cnt")


# ------------------------------------------------------------ top locations

def largest_locations(pages: DataFrame, k: int = 3) -> DataFrame:
    """The k current locations with the most residents.

    Ties go to the lower page, then the earlier position in the page, then
    the smaller id, so the order is the one a reader of the pages sees.
    """
    return to_target_rows(largest_rows(pages, k))


def largest_rows(pages: DataFrame, k: int) -> DataFrame:
    """The rows behind :func:`largest_locations`, with all their columns."""
    return top_k(current_locations(pages),
                 [F.desc("resident_cnt"), F.asc("page"), F.asc("position"), F.asc("id")], k)


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three locations with the most residents, as upserted into the table."""
    return largest_locations(read_table(spark, data_dir, "location_pages"))


TOP_LOCATIONS_SQL = f"""
WITH {_VERSIONS_SQL}
SELECT CAST(id AS VARCHAR) AS id, name, type, dimension, resident_cnt FROM current
ORDER BY resident_cnt DESC, page, position, id LIMIT 3
"""


def top_locations_job(spark: SparkSession, pages_path: str, table_root: str,
                      failed_path: str) -> DataFrame:
    """Load the three largest locations and upsert them by id into the table.

    Writes the unusable fetches to ``failed_path``. The batch is named for the
    latest fetch among the pages, so running the job on the same pages again
    changes nothing; without any usable row it raises and changes nothing.
    Returns the table after the upsert.
    """
    pages = spark.read.parquet(pages_path)
    unusable_fetches(pages).write.mode("overwrite").parquet(failed_path)
    top = to_tracked_rows(largest_rows(pages, 3))
    if top.isEmpty():
        raise EmptyBatchError(f"no usable locations in {pages_path}; {table_root} was not changed")
    table = location_table(spark, table_root, "string")
    table.write(top, pages.agg(F.date_format(F.max("fetched_at"), "yyyyMMddHHmmssSSSSSS")).first()[0])
    return current_rows(table)


# -------------------------------------------------------- daily upserts

def to_tracked_rows(locations: DataFrame) -> DataFrame:
    """Target rows plus the fetch that produced them."""
    return locations.select(F.col("id").cast("string").alias("id"), "name", "type",
                            "dimension", "resident_cnt", "fetched_at", "fetch_id")


def location_table(spark: SparkSession, root: str, batch_type: str = "date") -> BatchTable:
    """The location table; its batches are fetch days unless told otherwise."""
    return BatchTable(spark, root, TRACKED_SCHEMA, batch_type)


def current_rows(table: BatchTable) -> DataFrame:
    """The target rows: each id as its latest fetch had it, whichever batch that came in."""
    return table.current("id", [F.col("fetched_at"), F.col("fetch_id")]).select(*TARGET_SCHEMA.fieldNames())


def daily_rows(pages: DataFrame) -> DataFrame:
    """For every fetch day, the latest usable version of each id fetched on it."""
    versions = fetched_locations(pages).withColumn("_k", F.struct("id", F.to_date("fetched_at")))
    rows = latest_by_key(versions, "_k", [F.col("fetched_at"), F.col("fetch_id")])
    return to_tracked_rows(rows).withColumn("batch", F.to_date("fetched_at"))


def upsert_day(table: BatchTable, pages: DataFrame, day) -> None:
    """The scheduled daily job: upsert one day's versions by id.

    Rerunning any day, even an old one, replaces that day's rows only. A day
    without usable rows raises and changes nothing.
    """
    rows = daily_rows(pages.where(F.to_date("fetched_at") == F.lit(day)))
    if rows.isEmpty():
        raise EmptyBatchError(f"no usable locations were fetched on {day}; {table.path} was not changed")
    table.write_all(rows)


def replay_daily_upserts(pages: DataFrame, table: BatchTable) -> DataFrame:
    """Run the daily upsert for all fetch days; returns the days that failed.

    Days don't depend on each other, so the pages are parsed once and all days
    written in one job. A day without usable rows is a failed run: it is
    reported (``day``, ``fetches``) and changes nothing.
    """
    table.write_all(daily_rows(pages))
    days = pages.groupBy(F.to_date("fetched_at").alias("day")).agg(F.count(F.lit(1)).alias("fetches"))
    written = table.rows().select(F.col("batch").alias("day")).distinct()
    return days.join(written, "day", "left_anti")


def location_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fetches day by day as upserts into a fresh location table.

    Failed days are written next to the table, under ``failed_days``.
    """
    root = scratch_path(spark, "location_table")
    table = location_table(spark, f"{root}/locations")
    failed = replay_daily_upserts(read_table(spark, data_dir, "location_pages"), table)
    failed.write.parquet(f"{root}/failed_days")
    return current_rows(table)


LOCATION_DAILY_UPSERT_SQL = f"""
WITH {_VERSIONS_SQL}
SELECT CAST(id AS VARCHAR) AS id, name, type, dimension, resident_cnt FROM current
"""


# ------------------------------------------------------- resident history

def resident_history(pages: DataFrame) -> DataFrame:
    """Resident count of every location on every day it was fetched.

    Per (id, fetch day) the version from that day's latest fetch is kept,
    with the change against the previous fetched day (NULL on the first).
    The latest-per-day reduction is a partial aggregate; the day-to-day
    change is a window per location over its fetch days only.
    """
    daily = latest_by_key(
        fetched_locations(pages).withColumn("fetch_day", F.to_date("fetched_at"))
        .withColumn("_k", F.struct("id", "fetch_day")),
        "_k", [F.col("fetched_at"), F.col("fetch_id")])
    w = Window.partitionBy("id").orderBy("fetch_day")
    return daily.select("id", "fetch_day", "resident_cnt",
                        (F.col("resident_cnt") - F.lag("resident_cnt").over(w))
                        .alias("change"))


def location_resident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resident count of every location per fetch day, with the day-to-day change."""
    return resident_history(read_table(spark, data_dir, "location_pages"))


LOCATION_RESIDENT_HISTORY_SQL = f"""
WITH {_VERSIONS_SQL},
daily AS (
  SELECT id, CAST(fetched_at AS DATE) AS fetch_day, resident_cnt FROM versions
  QUALIFY row_number() OVER (PARTITION BY id, CAST(fetched_at AS DATE)
                             ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT id, fetch_day, resident_cnt,
       resident_cnt - lag(resident_cnt) OVER (PARTITION BY id ORDER BY fetch_day) AS change
FROM daily
"""


# ------------------------------------------------------- change history

def change_history(pages: DataFrame) -> DataFrame:
    """Every version of every location with the period in which it was valid.

    A version begins at an id's first fetch and whenever its name, type,
    dimension or number of residents differs from the fetch before, so a return
    to an earlier state is a new version. The current one has no ``valid_to``.
    Fetches of one id at the same time are reduced to the latest before they
    are put in order.
    """
    state = ["name", "type", "dimension", "resident_cnt"]
    fetches = fetched_locations(pages).groupBy("id", F.col("fetched_at").alias("valid_from")).agg(
        F.max_by(F.struct(*state), "fetch_id").alias("state"))
    in_order = Window.partitionBy("id").orderBy("valid_from")
    changed = fetches.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select("id", "state.*", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def location_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full change history of every location."""
    return change_history(read_table(spark, data_dir, "location_pages"))


LOCATION_VERSIONS_SQL = f"""
WITH {_VERSIONS_SQL},
f AS (
  SELECT id, name, type, dimension, resident_cnt, fetched_at AS valid_from FROM versions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY fetch_id DESC) = 1),
c AS (
  SELECT * FROM f WINDOW w AS (PARTITION BY id ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR type IS DISTINCT FROM lag(type) OVER w
       OR dimension IS DISTINCT FROM lag(dimension) OVER w OR resident_cnt IS DISTINCT FROM lag(resident_cnt) OVER w)
SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to FROM c
"""


# ------------------------------------------------------- by dimension

def dimension_summary(pages: DataFrame) -> DataFrame:
    """Location count, resident total and maximum per dimension."""
    return (current_locations(pages).groupBy("dimension")
            .agg(F.count(F.lit(1)).alias("locations"),
                 F.sum("resident_cnt").cast("long").alias("residents"),
                 F.max("resident_cnt").alias("max_residents")))


def locations_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location counts and resident totals per dimension of the current snapshot."""
    return dimension_summary(read_table(spark, data_dir, "location_pages"))


LOCATIONS_BY_DIMENSION_SQL = f"""
WITH {_VERSIONS_SQL}
SELECT dimension, count(*) AS locations, CAST(sum(resident_cnt) AS BIGINT) AS residents,
       max(resident_cnt) AS max_residents
FROM current GROUP BY dimension
"""
