"""quarry: batch reports, ingestion, data-quality checks and tabular models on Spark.

Jobs are plain functions from DataFrames to DataFrames, with reading and
writing kept at the edges (``quarry.sources``). ``quarry.plans`` holds the
end-to-end jobs, ``quarry.operators`` the reusable relational, quality,
sketch and graph operators, ``quarry.functions`` column expressions,
``quarry.ml`` model fitting, tuning and scoring, and ``quarry.streaming`` the
incremental versions of the reports.
"""

__version__ = "0.1.0"
