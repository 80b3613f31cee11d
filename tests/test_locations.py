"""Location ingestion: parsing, current versions, keyed upserts and replays."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from quarry.plans import locations as lo
from quarry.sources.tables import BatchTable, EmptyBatchError

ORACLE_CASES = [
    (lo.failed_pages, lo.FAILED_PAGES_SQL),
    (lo.location_snapshot, lo.LOCATION_SNAPSHOT_SQL),
    (lo.top_locations, lo.TOP_LOCATIONS_SQL),
    (lo.location_daily_upsert, lo.LOCATION_DAILY_UPSERT_SQL),
    (lo.locations_by_dimension, lo.LOCATIONS_BY_DIMENSION_SQL),
    (lo.location_versions, lo.LOCATION_VERSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), sql, data_dir)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "id long, name string")


def test_a_batch_written_again_replaces_itself_only(spark, tmp_out):
    table = BatchTable(spark, f"{tmp_out}/t", "id long, name string", "bigint")
    read = lambda: sorted(tuple(r) for r in table.current("id", [F.col("batch")]).collect())
    assert read() == [] and table.newest().count() == 0
    table.write(_rows(spark, [(1, "a"), (2, "b")]), 9)
    table.write(_rows(spark, [(2, "B"), (3, "c")]), 10)
    for _ in range(2):
        assert read() == [(1, "a"), (2, "B"), (3, "c")] and table.newest().count() == 2
        table.write(_rows(spark, [(2, "B"), (3, "c")]), 10)
    table.write(_rows(spark, []), 11)
    assert table.newest().count() == 2
    table.write(_rows(spark, [(1, "new")]), 9)
    assert read() == [(1, "new"), (2, "B"), (3, "c")]


def test_top_locations_job_upserts_into_existing_table(spark, mid_dir, tmp_out):
    root = os.path.join(tmp_out, "locations")
    kept = spark.createDataFrame([("999999", "kept", "t", "d", 1, None, 1)], lo.TRACKED_SCHEMA)
    lo.location_table(spark, root, "string").write(kept, "earlier")
    pages = f"{mid_dir}/location_pages.parquet"
    after = sorted(lo.top_locations_job(spark, pages, root, os.path.join(tmp_out, "failed")).collect())
    again = sorted(lo.top_locations_job(spark, pages, root, os.path.join(tmp_out, "failed")).collect())
    assert len(after) == 4 and after == again
    assert spark.read.parquet(os.path.join(tmp_out, "failed")).count() == \
        lo.failed_pages(spark, mid_dir).count()
    spark.read.parquet(pages).where("status <> 200").write.parquet(f"{tmp_out}/bad")
    with pytest.raises(EmptyBatchError):
        lo.top_locations_job(spark, f"{tmp_out}/bad", root, os.path.join(tmp_out, "failed"))


def test_daily_rerun_of_any_day_leaves_table_unchanged(spark, mid_dir, tmp_out):
    pages = spark.read.parquet(f"{mid_dir}/location_pages.parquet")
    table = lo.location_table(spark, os.path.join(tmp_out, "daily"))
    lo.replay_daily_upserts(pages, table)
    before = sorted(lo.current_rows(table).collect())
    days = [r[0] for r in table.rows().select("batch").distinct().orderBy("batch").collect()]
    for day in (days[0], days[-1]):
        lo.upsert_day(table, pages, day)
    assert sorted(lo.current_rows(table).collect()) == before


def test_days_without_usable_rows_fail_and_the_replay_goes_on(spark, tmp_out):
    one = '{"results": [{"id": 1, "name": "%s", "residents": ["u"]}]}'
    # Made-up fetches: a good day, an empty list, an error, and a good day again.
    bodies = [(1, 200, one % "a"), (2, 200, '{"results": []}'), (3, 500, one % "x"), (4, 200, one % "b")]
    pages = spark.createDataFrame([(i, 1, s, b) for i, s, b in bodies], "fetch_id long, page int, status int, body string").selectExpr(
        "*", "timestamp_ntz'2022-03-01 05:00:00' + make_dt_interval(int(fetch_id)) AS fetched_at")
    table = lo.location_table(spark, f"{tmp_out}/daily")
    failed = lo.replay_daily_upserts(pages, table)
    assert [(str(r.day), r.fetches) for r in failed.orderBy("day").collect()] == [("2022-03-03", 1), ("2022-03-04", 1)]
    assert [(r.id, r.name, r.resident_cnt) for r in lo.current_rows(table).collect()] == [("1", "b", 1)]
    with pytest.raises(EmptyBatchError):
        lo.upsert_day(table, pages, dt.date(2022, 3, 3))


def test_api_source_fetches_pages_in_parallel(spark, mid_dir, tmp_out):
    from quarry.sources.api_pages import PagedApiSource
    # Serve stored page bodies as local files: page n is the latest usable fetch of page n.
    pages = spark.read.parquet(f"{mid_dir}/location_pages.parquet")
    usable = lo.classify_fetches(pages).where(F.col("reason").isNull())
    latest = {r.page: r.body for r in usable.orderBy("fetched_at").collect()}
    folder = os.path.join(tmp_out, "api")
    os.makedirs(folder)
    n = max(latest)
    for page in range(1, n + 1):
        if page in latest:
            with open(os.path.join(folder, f"page{page}.json"), "w", encoding="utf-8") as f:
                f.write(latest[page])
    spark.dataSource.register(PagedApiSource)
    fetched = (spark.read.format("paged_api")
               .option("url", "file://" + folder + "/page{page}.json")
               .option("pages", str(n)).option("run_id", "7").load())
    assert fetched.rdd.getNumPartitions() == n
    rows = fetched.collect()
    missing = [r for r in rows if r.page not in latest]
    assert all(r.status != 200 for r in missing)
    assert {r.page for r in rows if r.status == 200} == set(latest)
    assert lo.unusable_fetches(fetched).count() == len(missing)
    assert lo.current_locations(fetched).count() > 0


def test_fetch_ids_of_long_runs_differ(tmp_out):
    from pyspark.sql.datasource import InputPartition
    from quarry.sources.api_pages import MOST_PAGES, PagedApiReader
    options = {"url": f"file://{tmp_out}/none{{page}}", "pages": str(MOST_PAGES)}
    fetch_id = lambda run, page: next(PagedApiReader(options | {"run_id": str(run)}).read(InputPartition(page)))[0]
    assert len({fetch_id(7, 100_001), fetch_id(7, MOST_PAGES), fetch_id(8, 1)}) == 3
    with pytest.raises(ValueError):
        PagedApiReader(options | {"pages": str(MOST_PAGES + 1)})


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_resident_history_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(lo.location_resident_history(spark, data_dir), lo.LOCATION_RESIDENT_HISTORY_SQL,
                data_dir)


def test_only_whole_valid_pages_are_used(spark):
    good = '{"results": [{"id": 1, "name": "a", "residents": []}, null, {"name": "no id"}]}'
    # Made-up bodies: text after the end, single quotes, cut off, no list, two values.
    bad = [good + " x", good.replace('"', "'"), good[:-3], '{"results": {"id": 1}}', good + "," + good, ""]
    pages = spark.createDataFrame([(i, 1, 200, b) for i, b in enumerate([good, *bad])] + [(9, 1, 500, good)],
                                  "fetch_id long, page int, status int, body string").selectExpr(
        "*", "timestamp_ntz'2022-03-01 00:00:00' AS fetched_at")
    found = {r.fetch_id: r.reason for r in lo.unusable_fetches(pages).collect()}
    assert found == {i: "unparsable" for i in range(1, 7)} | {9: "http_status"}
    assert [(r.id, r.resident_cnt) for r in lo.fetched_locations(pages).collect()] == [(1, 0)]


def test_a_return_to_an_old_state_is_a_new_version(spark):
    page = lambda name, n: '{"results": [{"id": 1, "name": %s, "residents": [%s]}]}' % (name, ", ".join(['"u"'] * n))
    # Made-up fetches by day: a change and back, no change, a null name, two at one time.
    days = [(1, 1, '"a"', 1), (2, 2, '"b"', 1), (3, 3, '"a"', 1), (4, 4, '"a"', 1), (5, 5, "null", 1), (6, 6, "null", 1),
            (8, 7, '"z"', 2), (7, 7, '"y"', 2)]
    pages = spark.createDataFrame([(i, d, page(n, r)) for i, d, n, r in days], "fetch_id long, day int, body string").selectExpr(
        "fetch_id", "1 AS page", "200 AS status", "body", "timestamp_ntz'2022-03-01 00:00:00' + make_dt_interval(day) AS fetched_at")
    got = [(r.name, r.valid_from.day - 1, r.valid_to and r.valid_to.day - 1) for r in lo.change_history(pages).orderBy("valid_from").collect()]
    assert got == [("a", 1, 2), ("b", 2, 3), ("a", 3, 5), (None, 5, 7), ("z", 7, None)]
