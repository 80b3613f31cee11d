"""Client master-data quality: metrics, leveled checks, row tagging, masking.

The client table is dirty by nature (repeated ids, NULLs, out-of-range
ages, free-text sex values), so these jobs measure and tag rather than
fail. All scalar metrics of a report come from one aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import mask_middle
from quarry.operators import quality as dq
from quarry.operators.relational import non_null_share, share_if
from quarry.operators.sketches import approx_distinct
from quarry.session import checkpointed
from quarry.sources.files import read_table, write_parquet

# Columns whose completeness the client profile reports.
PROFILE_COMPLETENESS = ["name", "surname", "second_name", "passport_num", "city"]
# Accepted values of the sex column (exact text).
SEX_VALUES = ["male", "female"]


# ------------------------------------------------------------------ profile

def profile_metrics() -> list[dq.Metric]:
    """Size, completeness of five columns and shares of out-of-range values."""
    metrics = [dq.size()]
    metrics += [dq.completeness(c) for c in PROFILE_COMPLETENESS]
    metrics += [dq.compliance("age less than 0", F.col("age") < 0),
                dq.compliance("age great than 100", F.col("age") > 100),
                dq.compliance("orders less than 0", F.col("total_orders") < 0)]
    return metrics


def client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine quality metrics of the client table in long format."""
    return dq.analyze(read_table(spark, data_dir, "shop_clients"), profile_metrics())


def client_profile_job(spark: SparkSession, data_path: str, report_path: str) -> None:
    """Write the client metrics report as Parquet to the report path."""
    metrics = dq.analyze(spark.read.parquet(data_path), profile_metrics())
    write_parquet(metrics.coalesce(1), report_path)


CLIENT_PROFILE_SQL = """
SELECT 'Dataset' AS entity, '*' AS instance, 'Size' AS name, CAST(count(*) AS DOUBLE) AS value
FROM shop_clients
UNION ALL SELECT 'Column', 'name', 'Completeness', count(name) / count(*) FROM shop_clients
UNION ALL SELECT 'Column', 'surname', 'Completeness', count(surname) / count(*) FROM shop_clients
UNION ALL SELECT 'Column', 'second_name', 'Completeness', count(second_name) / count(*) FROM shop_clients
UNION ALL SELECT 'Column', 'passport_num', 'Completeness', count(passport_num) / count(*) FROM shop_clients
UNION ALL SELECT 'Column', 'city', 'Completeness', count(city) / count(*) FROM shop_clients
UNION ALL SELECT 'Column', 'age less than 0', 'Compliance',
  count(*) FILTER (WHERE age < 0) / count(*) FROM shop_clients
UNION ALL SELECT 'Column', 'age great than 100', 'Compliance',
  count(*) FILTER (WHERE age > 100) / count(*) FROM shop_clients
UNION ALL SELECT 'Column', 'orders less than 0', 'Compliance',
  count(*) FILTER (WHERE total_orders < 0) / count(*) FROM shop_clients
"""


# ------------------------------------------------------------------- checks

def client_check_suite(min_rows: int = 20000) -> list[dq.Check]:
    """Nine constraints in four leveled checks."""
    return [
        dq.Check("Users Age Check", "Warning", [
            dq.has_max("age", lambda v: v <= 100, "max(age) <= 100"),
            dq.is_non_negative("age"),
            dq.is_complete("age")]),
        dq.Check("Users FIO Check", "Warning", [
            dq.is_complete("name"), dq.is_complete("surname"),
            dq.is_complete("second_name")]),
        dq.Check("Users Sex Check", "Warning", [dq.is_contained_in("sex", SEX_VALUES)]),
        dq.Check("Users Dataset Check", "Error", [
            dq.has_size(lambda v: v >= min_rows, f"size >= {min_rows}"),
            dq.is_unique("id")]),
    ]


def verify_clients(clients: DataFrame, min_rows: int = 20000) -> tuple[DataFrame, DataFrame]:
    """Verdict rows and the metric rows behind them."""
    return dq.verify(clients, client_check_suite(min_rows))


def client_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify nine constraints on the client table; one verdict row per constraint."""
    verdicts, _ = verify_clients(read_table(spark, data_dir, "shop_clients"))
    return verdicts


CLIENT_CHECKS_SQL = """
WITH m AS (
  SELECT 'Users Age Check' AS "check", 'Warning' AS check_level, 'max(age) <= 100' AS "constraint",
         CAST(max(age) AS DOUBLE) AS value, max(age) <= 100 AS ok FROM shop_clients
  UNION ALL
  SELECT 'Users Age Check', 'Warning', 'non_negative(age)',
         count(*) FILTER (WHERE age IS NULL OR age >= 0) / count(*), NULL FROM shop_clients
  UNION ALL
  SELECT 'Users Age Check', 'Warning', 'complete(age)', count(age) / count(*), NULL FROM shop_clients
  UNION ALL
  SELECT 'Users FIO Check', 'Warning', 'complete(name)', count(name) / count(*), NULL FROM shop_clients
  UNION ALL
  SELECT 'Users FIO Check', 'Warning', 'complete(surname)', count(surname) / count(*), NULL FROM shop_clients
  UNION ALL
  SELECT 'Users FIO Check', 'Warning', 'complete(second_name)', count(second_name) / count(*), NULL
  FROM shop_clients
  UNION ALL
  SELECT 'Users Sex Check', 'Warning', 'contained_in(sex)',
         count(*) FILTER (WHERE sex IS NULL OR sex IN ('male', 'female')) / count(*), NULL
  FROM shop_clients
  UNION ALL
  SELECT 'Users Dataset Check', 'Error', 'size >= 20000', CAST(count(*) AS DOUBLE),
         count(*) >= 20000 FROM shop_clients
  UNION ALL
  SELECT 'Users Dataset Check', 'Error', 'unique(id)',
         sum(CASE WHEN n = 1 THEN 1 ELSE 0 END) / sum(n), NULL
  FROM (SELECT id, count(*) AS n FROM shop_clients WHERE id IS NOT NULL GROUP BY id)),
v AS (
  SELECT *, CASE WHEN coalesce(ok, value = 1.0, false) THEN 'Success' ELSE 'Failure' END
              AS constraint_status FROM m)
SELECT "check", check_level,
       CASE WHEN bool_and(constraint_status = 'Success') OVER (PARTITION BY "check")
            THEN 'Success' ELSE check_level END AS check_status,
       "constraint", constraint_status, value
FROM v
"""


# --------------------------------------------------------------- quarantine

# Rule names and the condition under which a row breaks each rule.
def _rules() -> list[tuple[str, F.Column]]:
    return [
        ("age_missing", F.col("age").isNull()),
        ("age_negative", F.col("age") < 0),
        ("age_over_100", F.col("age") > 100),
        ("name_missing", F.col("name").isNull()),
        ("surname_missing", F.col("surname").isNull()),
        ("second_name_missing", F.col("second_name").isNull()),
        ("sex_invalid", F.col("sex").isNotNull() & ~F.col("sex").isin(*SEX_VALUES)),
        ("id_repeated", F.col("_id_rows") > 1),
    ]


def tag_clients(clients: DataFrame) -> DataFrame:
    """All client columns plus ``reasons``: the sorted broken rule names.

    Repeated ids are found by counting rows per id (pre-aggregated per
    partition) and joining the counts back, a shuffle of the id only.
    """
    id_rows = clients.groupBy("id").agg(F.count(F.lit(1)).alias("_id_rows"))
    joined = clients.join(id_rows, clients["id"].eqNullSafe(id_rows["id"]), "left") \
        .drop(id_rows["id"])
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in _rules()]
    reasons = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return joined.withColumn("reasons", reasons).drop("_id_rows")


def client_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client row with the quality rules it breaks (empty when clean)."""
    return tag_clients(read_table(spark, data_dir, "shop_clients")).select("id", "reasons")


def client_quarantine_job(spark: SparkSession, data_path: str, clean_path: str,
                          quarantine_path: str) -> None:
    """Publish clean rows and quarantine the rest, with their reasons."""
    # Tagged once (one shuffle by id); both outputs read the checkpointed rows.
    tagged = checkpointed(tag_clients(spark.read.parquet(data_path)))
    tagged.where(F.size("reasons") == 0).drop("reasons") \
        .write.mode("overwrite").parquet(clean_path)
    tagged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)


CLIENT_QUARANTINE_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY id) AS id_rows FROM shop_clients)
SELECT id, list_sort(list_filter([
  CASE WHEN age IS NULL THEN 'age_missing' END,
  CASE WHEN age < 0 THEN 'age_negative' END,
  CASE WHEN age > 100 THEN 'age_over_100' END,
  CASE WHEN name IS NULL THEN 'name_missing' END,
  CASE WHEN surname IS NULL THEN 'surname_missing' END,
  CASE WHEN second_name IS NULL THEN 'second_name_missing' END,
  CASE WHEN sex IS NOT NULL AND sex NOT IN ('male', 'female') THEN 'sex_invalid' END,
  CASE WHEN id_rows > 1 THEN 'id_repeated' END], lambda x: x IS NOT NULL)) AS reasons
FROM c
"""


# ---------------------------------------------------------- duplicate ids

def repeated_ids(clients: DataFrame) -> DataFrame:
    """Ids on two or more rows, with row and distinct-version counts.

    Whole-row versions are de-duplicated first (NULLs equal), then counted
    per id alongside the row count; both steps pre-aggregate map-side.
    """
    versions = clients.groupBy(*clients.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("id")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") > 1))


def duplicate_client_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client ids occurring on several rows, with rows and distinct versions."""
    return repeated_ids(read_table(spark, data_dir, "shop_clients"))


DUPLICATE_CLIENT_IDS_SQL = """
SELECT id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM shop_clients GROUP BY ALL) v
GROUP BY id HAVING sum(n) > 1
"""


# ------------------------------------------------------------ profile by city

def city_profile(clients: DataFrame) -> DataFrame:
    """The client quality metrics per city value (NULL city is its own group)."""
    return clients.groupBy("city").agg(
        F.count(F.lit(1)).alias("clients"),
        *[non_null_share(c).alias(f"{c}_completeness")
          for c in ["name", "surname", "second_name", "passport_num"]],
        share_if(F.col("age") < 0).alias("age_below_0"),
        share_if(F.col("age") > 100).alias("age_above_100"),
        share_if(F.col("total_orders") < 0).alias("orders_below_0"))


def client_profile_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client quality metrics computed separately for each city."""
    return city_profile(read_table(spark, data_dir, "shop_clients"))


CLIENT_PROFILE_BY_CITY_SQL = """
SELECT city, count(*) AS clients,
       count(name) / count(*) AS name_completeness,
       count(surname) / count(*) AS surname_completeness,
       count(second_name) / count(*) AS second_name_completeness,
       count(passport_num) / count(*) AS passport_num_completeness,
       count(*) FILTER (WHERE age < 0) / count(*) AS age_below_0,
       count(*) FILTER (WHERE age > 100) / count(*) AS age_above_100,
       count(*) FILTER (WHERE total_orders < 0) / count(*) AS orders_below_0
FROM shop_clients GROUP BY city
"""


# ------------------------------------------------------------------ masking

def masked_cards(clients: DataFrame) -> DataFrame:
    """Card numbers with characters 5-12 replaced by eight X (JVM-side)."""
    return clients.select("id", "card_number", mask_middle("card_number").alias("hidden"))


def mask_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hide the middle digits of every client card number."""
    return masked_cards(read_table(spark, data_dir, "shop_clients"))


MASK_CARDS_SQL = """
SELECT id, card_number,
       CASE WHEN card_number IS NOT NULL
            THEN substr(card_number, 1, 4) || 'XXXXXXXX' || substr(card_number, 13) END AS hidden
FROM shop_clients
"""


# --------------------------------------------------------------- card issues

def card_problems(clients: DataFrame, digits: int = 16) -> DataFrame:
    """Client rows whose card number is not ``digits`` digits once spaces are removed.

    ``issue`` is the first that applies: 'missing' (NULL), 'empty' (nothing
    but spaces), 'not_digits' (any other character), 'too_short',
    'too_long'. Valid cards are absent.
    """
    compact = F.regexp_replace(F.col("card_number"), " ", "")
    issue = (F.when(F.col("card_number").isNull(), F.lit("missing"))
             .when(compact == "", F.lit("empty"))
             .when(~compact.rlike(r"^[0-9]+$"), F.lit("not_digits"))
             .when(F.length(compact) < digits, F.lit("too_short"))
             .when(F.length(compact) > digits, F.lit("too_long")))
    return (clients.select("id", "card_number", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def client_card_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client rows whose card number is not 16 digits after removing spaces."""
    return card_problems(read_table(spark, data_dir, "shop_clients"))


CLIENT_CARD_ISSUES_SQL = """
SELECT id, card_number, issue FROM (
  SELECT id, card_number,
         CASE WHEN card_number IS NULL THEN 'missing'
              WHEN replace(card_number, ' ', '') = '' THEN 'empty'
              WHEN NOT regexp_full_match(replace(card_number, ' ', ''), '[0-9]+') THEN 'not_digits'
              WHEN length(replace(card_number, ' ', '')) < 16 THEN 'too_short'
              WHEN length(replace(card_number, ' ', '')) > 16 THEN 'too_long' END AS issue
  FROM shop_clients) t
WHERE issue IS NOT NULL
"""


# ------------------------------------------------------- approximate distinct

def distinct_estimates(clients: DataFrame, max_relative_error: float = 0.02) -> DataFrame:
    """Exact rows plus HyperLogLog++ estimates of distinct ids and passports.

    One pass with fixed-size sketches per partition, merged at the end,
    sized so each estimate stays within ``max_relative_error``.
    """
    return clients.agg(
        F.count(F.lit(1)).alias("rows"),
        approx_distinct("id", max_relative_error).cast("double").alias("distinct_ids"),
        approx_distinct("passport_num", max_relative_error).cast("double")
        .alias("distinct_passports"))


def approx_client_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client ids and passport numbers."""
    return distinct_estimates(read_table(spark, data_dir, "shop_clients"))
