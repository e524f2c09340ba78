"""terracell: a PySpark engine for gridded environmental panels and located wildlife-conflict events.

Every public operator is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions,
so Catalyst can prune columns, push filters into the Parquet scan and plan the shuffles.

Subpackages:

* ``sources``   - declared schemas, table scans, flattening of landed API responses, sinks.
* ``functions`` - column expressions: number and date parsing, place-name text, GeoJSON/WKT geometry, hexagons.
* ``operators`` - table operators: masking and gap filling, exact quantiles, spatial joins, serial keys,
  geocoding ladders, dictionary place matching, k-means refinement.
* ``plans``     - the end-to-end jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming loaders with durable checkpoints.
"""

__version__ = "0.1.0"
