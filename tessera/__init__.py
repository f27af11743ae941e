"""Tessera: record linkage, recommendation, forest-cover classification and
stream word counts as composable Spark DataFrame jobs.

Subpackages:

* ``sources``   readers for raw text, CSV and Parquet inputs.
* ``functions`` reusable column expressions (strict integer parsing, hashing,
  control-character trimming, tokenising).
* ``operators`` DataFrame -> DataFrame building blocks grouped by domain.
* ``plans``     complete jobs that read the named tables and compose operators.
* ``streaming`` Structured Streaming sources and per-batch sinks.
"""

__version__ = "0.1.0"
