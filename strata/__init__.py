"""strata: layered (bronze, silver, gold) data pipelines on Apache Spark.

The package turns landed CSV and JSON feeds into validated, query-ready tables:

* ``strata.functions``  column expressions: exact rounding, strict parsing,
  file lineage and validation rules.
* ``strata.sources``    readers for landed files, manifests, JDBC and documents.
* ``strata.sinks``      writers for Parquet datasets, catalog tables, JDBC and documents.
* ``strata.operators``  reusable DataFrame steps: deduplication, keyed upsert,
  guards and quality rules.
* ``strata.streaming``  incremental file ingestion and per-trigger silver upserts.
* ``strata.plans``      the end-to-end jobs of the three domains (telecom churn,
  trending video statistics, marketplace orders).
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
