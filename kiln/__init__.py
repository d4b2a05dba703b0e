"""kiln: manufacturing and quality analytics on Apache Spark.

The package turns raw landing files of machining jobs and production records
into typed Bronze tables, cleaned Silver tables and Gold KPI tables, either in
batch or incrementally with Structured Streaming. It also publishes governed
views per role and profiles tables at scale.

Layout:

* ``kiln.functions``  column expressions (rounding, grading, keys, text).
* ``kiln.sources``    landing CSV lines, JSON intent documents, file IO.
* ``kiln.operators``  DataFrame operators: cleaning, KPIs, change merge,
                      governance, keys, profiling, nested intents.
* ``kiln.streaming``  file auto-ingest, streaming merge, maintained KPIs.
* ``kiln.plans``      end-to-end jobs of the form ``job(spark, root)`` that
                      read the raw tables under ``root`` and return a result.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
