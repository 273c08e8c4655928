"""valora: feature engineering, training, scoring and monitoring on Spark DataFrames.

The library turns raw records into model-ready features, models and monitored
predictions:

* ``functions``  - column expressions (amount and address parsing, scaling, dates,
  portable hashing, text scoring).
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning rules, monthly
  series, coordinate lookups, statistics, global positions, page parsing,
  keyed upserts, models, audio and label arrays).
* ``sources``    - reading and writing tables (Parquet, CSV, shards, split datasets,
  synthetic generators).
* ``plans``      - composed pipelines (listing cleaning, housing features,
  valuations, passenger features).
* ``streaming``  - Structured Streaming jobs (incremental ingest, monitors).
* ``jobs``       - runnable jobs taking ``(spark, data_dir)`` that read the named
  tables of a folder and return the result DataFrame.
"""

__version__ = "0.2.0"


def _ship_code_with_tasks() -> None:
    """Serialize this package's functions by value into Python tasks.

    Python steps (page parsing, audio, tokenizing) then run on executors that do
    not have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_code_with_tasks()
