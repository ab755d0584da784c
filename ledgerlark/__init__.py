"""ledgerlark: a Spark-native sales data-quality and analytics engine.

The library turns messy point-of-sale feeds into a validated star schema and
answers revenue, profit and quality questions over it.  Every operator is a
``DataFrame -> DataFrame`` (or ``Column -> Column``) transformation made of
built-in Spark expressions, so Catalyst plans, prunes and pushes down the work
and nothing is collected to the driver.

Packages:

* ``ledgerlark.functions`` - column expressions (text, numbers, dates, money).
* ``ledgerlark.operators`` - table-level operators (standardize, impute,
  validate, number, model, report).
* ``ledgerlark.sources``   - readers and writers (Parquet tables, CSV landing
  files, JDBC).
* ``ledgerlark.plans``     - end-to-end jobs that take a folder of tables.
* ``ledgerlark.streaming`` - Structured Streaming versions of the ingest and
  monitoring jobs.
"""

__version__ = "0.1.0"
