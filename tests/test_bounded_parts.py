"""Jobs that group whole flight rows keep each task's share small, with the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from quarry.operators import relational
from quarry.plans import aircraft_delays as ad
from quarry.plans import flight_quality as fq
from quarry.plans import flights as fl


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_PART", 4_000)


def test_profile_counts_rows_in_parts(spark, odd_dir, capsys):
    profile = fq.flights_profile(spark, odd_dir)
    profile.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same(profile, fq.FLIGHTS_PROFILE_SQL, odd_dir)


def test_ingest_drops_repeats_in_parts(spark, odd_dir):
    clean = fl.flights_ingest(spark, odd_dir)
    assert_same(clean, fl.FLIGHTS_INGEST_SQL, odd_dir)
    assert max(r["count"] for r in clean.groupBy(F.spark_partition_id()).count().collect()) < 5_000


def test_inherited_delay_is_found_in_parts(spark, odd_dir, capsys):
    delays = ad.late_aircraft_delay(spark, odd_dir)
    delays.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same(delays, ad.LATE_AIRCRAFT_DELAY_SQL, odd_dir)
