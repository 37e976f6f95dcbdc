"""trendlake: epidemic, game-popularity and trending-video data on one daily calendar.

The package is a set of PySpark DataFrame transformations:

* ``functions``  column expressions (tolerant number and date parsing, JSON shape checks);
* ``operators``  generic table operators (one row per key, size-checked broadcast,
  calendar filters, trailing windows, daily upsampling);
* ``sources`` / ``sinks``  readers and writers for the raw forms the data arrives in;
* ``plans``      the epidemic, game and video pipelines built from those pieces;
* ``jobs``       table-level entry points, each taking ``(spark, tables_dir)``;
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
