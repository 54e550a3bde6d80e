"""strata: Spark-native medallion lakehouse operators and the movie-catalogue pipeline built on them.

Layers
------
* ``strata.functions``  – Column -> Column cleansing rules (dates, money, numbers, text, keys).
* ``strata.operators``  – DataFrame -> DataFrame building blocks (survivorship, gap filling,
  dense surrogate keys, dimensional joins, graph components, quality checks).
* ``strata.sources``    – raw feeds, CSV/JSON landing ingestion and layered table storage.
* ``strata.plans``      – the movie pipeline: silver and gold builders, business questions,
  audits and the daily jobs.
* ``strata.streaming``  – incremental (Structured Streaming and per-load merge) variants.
"""

__version__ = "0.1.0"
