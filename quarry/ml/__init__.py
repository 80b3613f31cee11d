"""Feature pipelines, tuning, metrics, model persistence and a run table on MLlib."""
