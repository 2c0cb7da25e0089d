"""tarmac: batch and streaming reporting jobs for flight records and paged location APIs.

The library is a set of DataFrame functions:

* ``tarmac.sources``   -- table readers, schema conformance, a paged REST source and a JDBC reader
* ``tarmac.functions`` -- column expressions (dates, exact correlation, location JSON parsing)
* ``tarmac.operators`` -- reusable relational steps (grouped statistics, top-k, dimension joins,
  data-quality checks)
* ``tarmac.plans``     -- the reports themselves, as DataFrame -> DataFrame functions and
  ``run_*`` jobs that read a folder of Parquet tables
* ``tarmac.sinks``     -- safe Parquet/catalog/JDBC writers
* ``tarmac.streaming`` -- Structured Streaming versions of the reports

The caller owns the SparkSession; every job takes it as its first argument.
"""

__version__ = "0.1.0"
