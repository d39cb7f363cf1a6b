"""tidepool: batch reporting and regression over trading bars and a yearly panel, on Spark.

Subpackages:

- ``sources``: tables, dated CSV deliveries, object listings and report snapshots.
- ``functions``: column expressions (validation, report measures, hashing, rounding).
- ``operators``: reusable DataFrame operators (filters, grouped statistics,
  positional leads, splits, de-duplication, latest-wins merges).
- ``models``: feature preparation, linear regression and a small neural regressor.
- ``plans``: the jobs themselves, each a function of ``(spark, root)`` returning a DataFrame.
- ``streaming``: Structured Streaming versions of the delivery jobs.
"""

__version__ = "0.1.0"
