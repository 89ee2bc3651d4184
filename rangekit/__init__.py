"""rangekit: Spark jobs for serial-number ranges and prepaid-card refunds.

Cards carry 10-digit serials; customers return them as closed serial ranges
``[lo, hi]``.  The library checks such ranges against stock, the fraud list and
earlier claims, runs the refund workflow (requests, write-offs, activations) as
batch and streaming jobs, and builds the money reports, all on DataFrames.

Layout:

* ``sources``   - declared table schemas, typed loading and writing.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - the table-in, table-out operators (interval joins, checks,
  workflow steps, reports, activation, sketches, models).
* ``plans``     - runnable jobs of ``(spark, base_dir)`` that read the tables
  from one folder and compose the operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["constants"]
