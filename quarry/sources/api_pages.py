"""Fetching the pages of a paged JSON API as a Spark data source.

Each page is one input partition, so pages are fetched in parallel by the
executors and never pass through the driver. Every fetch becomes one row in
the same shape as stored fetch logs (``fetch_id, page, fetched_at, status,
body``), so the location jobs treat live and stored fetches alike: a
non-200 status or an unparsable body is reported, not raised.

Usage::

    spark.dataSource.register(PagedApiSource)
    pages = (spark.read.format("paged_api")
             .option("url", "https://host/api/location?page={page}")
             .option("pages", "30").load())

The URL template's ``{page}`` is replaced by 1..pages. Connection details
come from the caller; ``timeout`` (seconds) and ``run_id`` (the fetch id
prefix, default: the current time in milliseconds) are optional.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

MOST_PAGES = 2**20 - 1  # of one run, so that no two runs share a fetch id
FETCH_SCHEMA = "fetch_id bigint, page int, fetched_at timestamp_ntz, status int, body string"


class PagedApiSource(DataSource):
    """Data source ``paged_api``: one row per fetched page (options ``url``, ``pages``)."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(self.options)


class PagedApiReader(DataSourceReader):
    """Plans one input partition per page and fetches it on an executor."""

    def __init__(self, options):
        self.url = options["url"]
        self.pages = int(options["pages"])
        if self.pages > MOST_PAGES:
            raise ValueError(f"a run has {MOST_PAGES} pages at most, not {self.pages}; split it into several")
        self.timeout = float(options.get("timeout", "30"))
        self.run_id = int(options.get("run_id", str(int(time.time() * 1000))))

    def partitions(self):
        return [InputPartition(page) for page in range(1, self.pages + 1)]

    def read(self, partition):
        page = partition.value
        status, body = fetch(self.url.format(page=page), self.timeout)
        yield (self.run_id * (MOST_PAGES + 1) + page, page,
               dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, body)


def fetch(url: str, timeout: float) -> tuple[int, str]:
    """(status, body) of one GET; errors become a status, never an exception."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return int(status), response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return int(err.code), err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError) as err:
        return 599, str(err)
