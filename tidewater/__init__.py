"""tidewater: seasonal trend analysis of estuary monitoring data on Apache Spark.

The package turns raw station files into monthly means, pairs air and water
temperatures, removes the air effect with a pooled least-squares line and runs
the seasonal Mann-Kendall test with Sen's slope per station. Every step is a
function from DataFrame to DataFrame built from Spark's own expressions, so
Catalyst plans the whole chain and the same code runs on a laptop or a cluster.

Layout:

- ``tidewater.functions``: column expressions (text cleaning, time parsing,
  exact means, report number formatting).
- ``tidewater.sources``: table loading, file-name parsing, stage text readers
  and writers.
- ``tidewater.operators``: the data operators (cleaning, audit, resampling,
  pairing, regression, trend statistics, summaries).
- ``tidewater.plans``: end-to-end jobs of ``(spark, tables_dir)``.
- ``tidewater.streaming``: incremental and streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
