"""shoplens: customer-investigation analytics for retail data on Apache Spark.

Every analysis is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark built-ins, so the same code runs on a laptop or on a large cluster.

Layout:

* ``sources``   - fixed table schemas, the table bundle, CSV readers and parsers.
* ``functions`` - column expressions whose Spark default differs from what the
  analyses need (keypad spelling, initials, first-bracket colour, ages, ...).
* ``operators`` - reusable relational building blocks (distinct orders, sales
  lines, uniqueness checks, top-k, global ranking, sketches, graph labelling).
* ``plans``     - the analyses themselves, grouped by subject.
* ``streaming`` - Structured Streaming jobs with restartable, exactly-once sinks.
* ``jobs``      - one entry point per analysis taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
