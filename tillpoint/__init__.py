"""tillpoint: Spark-native analytics for a shop, its accounts and its hosts.

The library is a set of lazy ``DataFrame -> DataFrame`` operators (``operators``),
readers and writers (``sources``), column-expression helpers (``functions``),
whole jobs that read tables and write results (``plans``) and Structured
Streaming versions of the jobs that run continuously (``streaming``).
"""

__version__ = "0.1.0"
