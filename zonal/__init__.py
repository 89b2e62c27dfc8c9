"""zonal: regional and public-health analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- loading raw inputs (delimited text, XML documents, shapefiles)
                   into typed tables, and writing results out.
* ``functions`` -- column expressions (typing rules, ZIP codes, distances, dates).
* ``operators`` -- reusable DataFrame operators (moving averages, ranking, key
                   enforcement, statistics, spatial joins, graph iterations).
* ``plans``     -- the end-to-end jobs, each a function of ``(spark, base_dir)``
                   that reads the Parquet tables under ``base_dir``.
* ``streaming`` -- Structured Streaming versions of the ingest and call jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
