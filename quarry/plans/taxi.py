"""Taxi tip reports from raw trip text.

Raw records are strings exactly as exported. Every record is validated with
JVM-side parsing (regular expressions and ``try_*`` functions): a record is
rejected, with the first failing reason, when its pickup time, payment type
or tip cannot be parsed. Parsing happens before any year or code filter, so
bad records of any year are reported.

Money is summed exactly as integer cents and means are rounded to whole
cents with halves rounded up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import (cents_to_decimal, decode_payment, format_two_decimals, is_integer_text,
                                     mean_cents_half_up, month_bucket, parse_decimal_text,
                                     parse_double_text, parse_int_text, parse_timestamp_text,
                                     year_range)
from quarry.operators import quality as dq
from quarry.session import checkpointed
from quarry.sources.files import read_csv_text, read_table, write_csv_report, write_parquet

# Raw export columns in file order (position 0 first).
TAXI_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]
# Positions of the three fields the tip report reads.
PICKUP_POS, PAYMENT_POS, TIP_POS = 1, 9, 13

REJECT_REASONS = ["bad_pickup", "bad_payment_type", "bad_tip"]


def parse_tip_fields(raw: DataFrame, pickup: str = "tpep_pickup_datetime",
                     payment: str = "payment_type", tip: str = "tip_amount") -> DataFrame:
    """Add ``pickup_at``, ``payment_code``, ``tip`` (decimal) and ``reason``.

    ``reason`` is the first failing test ('bad_pickup', 'bad_payment_type',
    'bad_tip') or NULL for an accepted record.
    """
    # Behind a generator, filters on the parsed fields stay above the parsing,
    # so each text is parsed once.
    parsed = raw.select("*", F.inline(F.array(F.struct(
        parse_timestamp_text(pickup).alias("pickup_at"),
        parse_int_text(payment).alias("payment_code"),
        parse_decimal_text(tip, 28, 10).alias("tip")))))
    reason = (F.when(F.col("pickup_at").isNull(), F.lit("bad_pickup"))
              .when(~is_integer_text(payment), F.lit("bad_payment_type"))
              .when(F.col("tip").isNull(), F.lit("bad_tip")))
    return parsed.withColumn("reason", reason)


def labelled_tips(raw: DataFrame, year: int | None = 2020, **fields) -> DataFrame:
    """Accepted records with a known payment label: Month, Payment_type, tip.

    ``year`` keeps one calendar year; ``None`` keeps all years.
    """
    parsed = parse_tip_fields(raw, **fields).where(F.col("reason").isNull())
    if year is not None:
        parsed = parsed.where(year_range("pickup_at", year))
    return (parsed.withColumn("Payment_type", decode_payment("payment_code"))
            .where(F.col("Payment_type").isNotNull())
            .select(month_bucket("pickup_at").alias("Month"), "Payment_type", "tip"))


def tip_sums(tips: DataFrame) -> DataFrame:
    """Exact sums in cents, with fractions, and counts per (Month, Payment_type)."""
    return (tips.groupBy("Month", "Payment_type")
            .agg(F.sum((F.col("tip") * 100).cast("decimal(28,8)")).alias("sum_cents"),
                 F.count(F.lit(1)).alias("trips")))


def tip_report(sums: DataFrame) -> DataFrame:
    """Mean tip per group as text with two decimals, rounded half up."""
    avg = cents_to_decimal(mean_cents_half_up(F.col("sum_cents"), F.col("trips")))
    return sums.select("Month", "Payment_type",
                       format_two_decimals(avg).alias("Tips_average_amount"))


def mean_tips_2020(raw: DataFrame, **fields) -> DataFrame:
    """The 2020 tip report (unsorted) from raw records."""
    return tip_report(tip_sums(labelled_tips(raw, 2020, **fields)))


def monthly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxi tip per month of 2020 and payment type, sorted by month and label."""
    raw = read_table(spark, data_dir, "taxi_rides")
    return mean_tips_2020(raw).orderBy("Month", "Payment_type")


def monthly_tips_job(spark: SparkSession, csv_path: str, report_path: str,
                     quarantine_path: str) -> None:
    """Read raw CSV text, quarantine rejected records, write the sorted CSV report.

    Only the fields at positions 1, 9 and 13 are used; their names come from
    the header row, other fields are ignored.
    """
    raw = read_csv_text(spark, csv_path)
    cols = raw.columns
    fields = {"pickup": cols[PICKUP_POS], "payment": cols[PAYMENT_POS], "tip": cols[TIP_POS]}
    narrow = raw.select(*[F.col(c) for c in fields.values()])
    # The text is parsed once; both outputs read the parsed rows back from the
    # shared checkpoint folder instead of parsing the CSV twice or caching it.
    parsed = checkpointed(parse_tip_fields(narrow, **fields))
    (parsed.where(F.col("reason").isNotNull())
     .select(*fields.values(), "reason").write.mode("overwrite").parquet(quarantine_path))
    accepted = parsed.where(F.col("reason").isNull() & year_range("pickup_at", 2020))
    tips = (accepted.withColumn("Payment_type", decode_payment("payment_code"))
            .where(F.col("Payment_type").isNotNull())
            .select(month_bucket("pickup_at").alias("Month"), "Payment_type", "tip"))
    write_csv_report(tip_report(tip_sums(tips)), report_path,
                     sort_by=["Month", "Payment_type"],
                     header_names=["Month", "Payment type", "Tips average amount"])


_PICKUP_SQL = (r"CASE WHEN regexp_full_match(tpep_pickup_datetime, "
               r"'(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})') THEN "
               r"try(make_timestamp("
               r"CAST(regexp_extract(tpep_pickup_datetime, '^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)$', 1) AS BIGINT), "
               r"CAST(regexp_extract(tpep_pickup_datetime, '^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)$', 2) AS BIGINT), "
               r"CAST(regexp_extract(tpep_pickup_datetime, '^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)$', 3) AS BIGINT), "
               r"CAST(regexp_extract(tpep_pickup_datetime, '^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)$', 4) AS BIGINT), "
               r"CAST(regexp_extract(tpep_pickup_datetime, '^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)$', 5) AS BIGINT), "
               r"CAST(regexp_extract(tpep_pickup_datetime, '^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)$', 6) AS DOUBLE))) END")
_PAYMENT_SQL = (r"CASE WHEN regexp_full_match(payment_type, ' *[+-]?\d+ *') "
                r"THEN TRY_CAST(trim(payment_type) AS INTEGER) END")
_TIP_SQL = (r"CASE WHEN regexp_full_match(tip_amount, ' *[+-]?(\d+(\.\d*)?|\.\d+) *') "
            r"THEN TRY_CAST(trim(tip_amount) AS DECIMAL(18,2)) END")

PARSED_TAXI_SQL = f"""
parsed AS (
  SELECT *, {_PICKUP_SQL} AS pickup_at, {_PAYMENT_SQL} AS payment_code, {_TIP_SQL} AS tip
  FROM taxi_rides),
labelled AS (
  SELECT *, CASE payment_code WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
            WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
            WHEN 6 THEN 'Voided trip' END AS label
  FROM parsed WHERE pickup_at IS NOT NULL AND payment_code IS NOT NULL AND tip IS NOT NULL)
"""

MONTHLY_TIPS_SQL = f"""
WITH {PARSED_TAXI_SQL},
sums AS (
  SELECT strftime(pickup_at, '%Y-%m') AS Month, label AS Payment_type,
         sum(CAST(tip * 100 AS BIGINT)) AS s, count(*) AS c
  FROM labelled WHERE label IS NOT NULL AND year(pickup_at) = 2020
  GROUP BY 1, 2)
SELECT Month, Payment_type,
       printf('%.2f', ((2 * s + c) - (((2 * s + c) % (2 * c)) + 2 * c) % (2 * c)) // (2 * c) / 100.0)
         AS Tips_average_amount
FROM sums ORDER BY Month, Payment_type
"""


# ---------------------------------------------------------------- all years

def tip_totals(raw: DataFrame) -> DataFrame:
    """Trips, exact tip total and rounded mean per month and label, every year."""
    sums = tip_sums(labelled_tips(raw, year=None))
    return sums.select(
        "Month", "Payment_type", "trips",
        cents_to_decimal(F.col("sum_cents")).alias("total_tip"),
        cents_to_decimal(mean_cents_half_up(F.col("sum_cents"), F.col("trips"))).alias("avg_tip"))


def tips_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tip totals and means by payment label over every year present."""
    return tip_totals(read_table(spark, data_dir, "taxi_rides"))


TIPS_ALL_YEARS_SQL = f"""
WITH {PARSED_TAXI_SQL},
sums AS (
  SELECT strftime(pickup_at, '%Y-%m') AS Month, label AS Payment_type,
         sum(CAST(tip * 100 AS BIGINT)) AS s, count(*) AS c
  FROM labelled WHERE label IS NOT NULL GROUP BY 1, 2)
SELECT Month, Payment_type, c AS trips, CAST(s / 100 AS DECIMAL(18,2)) AS total_tip,
       CAST(CAST(((2 * s + c) - (((2 * s + c) % (2 * c)) + 2 * c) % (2 * c)) // (2 * c)
                 AS DECIMAL(18,0)) / 100 AS DECIMAL(18,2)) AS avg_tip
FROM sums
"""


# ------------------------------------------------------------------- ingest

def typed_trips(raw: DataFrame) -> DataFrame:
    """Accepted records as a typed trip table (all years, repeats kept)."""
    parsed = parse_tip_fields(raw).where(F.col("reason").isNull())
    return parsed.select(
        F.col("pickup_at"),
        parse_timestamp_text("tpep_dropoff_datetime").alias("dropoff_at"),
        parse_int_text("VendorID").alias("vendor_id"),
        parse_int_text("passenger_count").alias("passenger_count"),
        parse_double_text("trip_distance").alias("trip_distance"),
        F.col("payment_code").alias("payment_type"),
        parse_decimal_text("fare_amount", 12, 2).alias("fare_amount"),
        F.col("tip").try_cast("decimal(12,2)").alias("tip_amount"),
        parse_decimal_text("total_amount", 12, 2).alias("total_amount"))


def taxi_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw taxi text turned into a typed trip table."""
    return typed_trips(read_table(spark, data_dir, "taxi_rides"))


def taxi_ingest_job(spark: SparkSession, csv_path: str, table_path: str,
                    quarantine_path: str) -> None:
    """Read CSV text with header and quoting; write rejects and the typed table.

    The typed table is partitioned by pickup month and written with dynamic
    partition overwrite, so reruns replace the months they produce.
    """
    raw = read_csv_text(spark, csv_path, columns=TAXI_COLUMNS)
    parsed = parse_tip_fields(raw)
    (parsed.where(F.col("reason").isNotNull()).select(*TAXI_COLUMNS, "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    trips = typed_trips(raw).withColumn("pickup_month", month_bucket("pickup_at"))
    # Gathering months keeps the number of files low; unlike a repartition, a
    # rebalance lets Spark split large months over several tasks.
    (trips.hint("rebalance", F.col("pickup_month")).sortWithinPartitions("pickup_month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("pickup_month")
     .parquet(table_path))


TAXI_INGEST_SQL = f"""
WITH {PARSED_TAXI_SQL}
SELECT CAST(pickup_at AS TIMESTAMP) AS pickup_at,
       CASE WHEN regexp_full_match(tpep_dropoff_datetime,
                 '(\\d{{4}})-(\\d{{1,2}})-(\\d{{1,2}}) (\\d{{1,2}}):(\\d{{1,2}}):(\\d{{1,2}})')
            THEN try(strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S')) END AS dropoff_at,
       CASE WHEN regexp_full_match(VendorID, ' *[+-]?\\d+ *') THEN TRY_CAST(trim(VendorID) AS INTEGER) END
         AS vendor_id,
       CASE WHEN regexp_full_match(passenger_count, ' *[+-]?\\d+ *')
            THEN TRY_CAST(trim(passenger_count) AS INTEGER) END AS passenger_count,
       CASE WHEN regexp_full_match(trip_distance, ' *[+-]?(\\d+(\\.\\d*)?|\\.\\d+) *')
            THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END AS trip_distance,
       payment_code AS payment_type,
       CASE WHEN regexp_full_match(fare_amount, ' *[+-]?(\\d+(\\.\\d*)?|\\.\\d+) *')
            THEN TRY_CAST(trim(fare_amount) AS DECIMAL(12,2)) END AS fare_amount,
       CAST(tip AS DECIMAL(12,2)) AS tip_amount,
       CASE WHEN regexp_full_match(total_amount, ' *[+-]?(\\d+(\\.\\d*)?|\\.\\d+) *')
            THEN TRY_CAST(trim(total_amount) AS DECIMAL(12,2)) END AS total_amount
FROM labelled
"""


# ------------------------------------------------------------------ rejects

def reject_counts(raw: DataFrame) -> DataFrame:
    """Rejected records per first failing reason, over all years."""
    return (parse_tip_fields(raw).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("records")))


def taxi_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected raw taxi records by the first reason they fail."""
    return reject_counts(read_table(spark, data_dir, "taxi_rides"))


TAXI_REJECTS_SQL = f"""
WITH {PARSED_TAXI_SQL}
SELECT reason, count(*) AS records FROM (
  SELECT CASE WHEN pickup_at IS NULL THEN 'bad_pickup'
              WHEN payment_code IS NULL THEN 'bad_payment_type'
              WHEN tip IS NULL THEN 'bad_tip' END AS reason
  FROM parsed) t
WHERE reason IS NOT NULL GROUP BY reason
"""


# -------------------------------------------------------------- payment mix

def payment_shares(raw: DataFrame) -> DataFrame:
    """Trips per pickup month and payment label with the label's share of the month.

    Only the pickup time must parse; unknown or unparsable codes are 'Other'.
    The per-month total is a window over the already aggregated rows (at most
    seven per month).
    """
    trips = (raw.select(parse_timestamp_text("tpep_pickup_datetime").alias("pickup_at"),
                        parse_int_text("payment_type").alias("code"))
             .where(F.col("pickup_at").isNotNull())
             .select(month_bucket("pickup_at").alias("Month"),
                     F.coalesce(decode_payment("code"), F.lit("Other")).alias("label")))
    counts = trips.groupBy("Month", "label").agg(F.count(F.lit(1)).alias("trips"))
    month_total = F.sum("trips").over(Window.partitionBy("Month"))
    return counts.withColumn("share", F.col("trips") / month_total)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup month and payment label with each label's share."""
    return payment_shares(read_table(spark, data_dir, "taxi_rides"))


PAYMENT_MIX_SQL = f"""
WITH {PARSED_TAXI_SQL},
counts AS (
  SELECT strftime(pickup_at, '%Y-%m') AS Month,
         coalesce(CASE payment_code WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
                  WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
                  WHEN 6 THEN 'Voided trip' END, 'Other') AS label,
         count(*) AS trips
  FROM parsed WHERE pickup_at IS NOT NULL GROUP BY 1, 2)
SELECT Month, label, trips, trips / sum(trips) OVER (PARTITION BY Month) AS share FROM counts
"""


# ------------------------------------------------------------ tip quantiles

def tip_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile tip per 2020 month and label.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges partial summaries, so a huge group never sits in one task; with
    ``accuracy`` 10000 the rank error is at most 0.01% of the group.
    """
    tips = labelled_tips(raw, 2020)
    q = F.percentile_approx(F.col("tip").cast("double"), [0.5, 0.9], accuracy)
    return (tips.groupBy("Month", "Payment_type")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("Month", "Payment_type", "trips",
                    F.col("_q")[0].alias("p50_tip"), F.col("_q")[1].alias("p90_tip")))


def approx_tip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile tip per 2020 month and payment label."""
    return tip_quantiles(read_table(spark, data_dir, "taxi_rides"))


# ------------------------------------------------------------------ profile

def raw_profile(raw: DataFrame) -> DataFrame:
    """Completeness of every raw field and shares of unparsable key fields."""
    parsed = raw.select(
        *TAXI_COLUMNS,
        parse_timestamp_text("tpep_pickup_datetime").alias("_pickup"),
        is_integer_text("payment_type").alias("_payment"),
        parse_decimal_text("tip_amount", 28, 10).alias("_tip"))
    metrics = [dq.size()]
    metrics += [dq.Metric("Column", c, "Completeness",
                          dq.share_if(F.col(c).isNotNull() & (F.trim(F.col(c)) != "")))
                for c in TAXI_COLUMNS]
    metrics += [dq.compliance("pickup unparsable", F.col("_pickup").isNull()),
                dq.compliance("payment unparsable", ~F.col("_payment")),
                dq.compliance("tip unparsable", F.col("_tip").isNull())]
    return dq.analyze(parsed, metrics)


def taxi_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of every raw taxi field and unparsable shares."""
    return raw_profile(read_table(spark, data_dir, "taxi_rides"))


TAXI_PROFILE_SQL = f"""
WITH {PARSED_TAXI_SQL}
SELECT 'Dataset' AS entity, '*' AS instance, 'Size' AS name, CAST(count(*) AS DOUBLE) AS value
FROM parsed
UNION ALL
SELECT 'Column', c, 'Completeness', v FROM (
  UNPIVOT (SELECT {", ".join(
      f"avg(CASE WHEN {c} IS NOT NULL AND trim({c}) <> '' THEN 1.0 ELSE 0.0 END) AS {c}"
      for c in TAXI_COLUMNS)} FROM parsed)
  ON COLUMNS(*) INTO NAME c VALUE v)
UNION ALL
SELECT 'Column', 'pickup unparsable', 'Compliance', avg(CASE WHEN pickup_at IS NULL THEN 1.0 ELSE 0.0 END) FROM parsed
UNION ALL
SELECT 'Column', 'payment unparsable', 'Compliance', avg(CASE WHEN regexp_full_match(payment_type, ' *[+-]?[0-9]+ *') THEN 0.0 ELSE 1.0 END) FROM parsed
UNION ALL
SELECT 'Column', 'tip unparsable', 'Compliance', avg(CASE WHEN tip IS NULL THEN 1.0 ELSE 0.0 END) FROM parsed
"""
