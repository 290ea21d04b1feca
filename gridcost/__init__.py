"""gridcost: electricity load-curve analytics and network-tariff optimisation on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators and ``Column`` builders:

* ``gridcost.functions`` - column expressions (reading validation, off-peak schedules,
  tariff bands, meter-id normalisation, time fields).
* ``gridcost.sources`` - readers and writers (parquet tables, semicolon CSV, ZIP archives,
  keyed table merges).
* ``gridcost.operators`` - the data work: readings, profiles, duration curves, scenario
  generation, pricing, recommendations, data quality, notices.
* ``gridcost.plans`` - whole jobs that take ``(spark, tables_dir)`` and return a DataFrame.
* ``gridcost.streaming`` - Structured Streaming forms of ingestion and running totals.
"""

__version__ = "0.1.0"
