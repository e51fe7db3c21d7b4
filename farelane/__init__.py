"""farelane: taxi, payment, feed and rating analytics on Spark DataFrames.

The package is organised by layer:

* ``sources``   - table readers, CSV scans, message decoders/encoders and sinks
* ``functions`` - scalar column expressions (all JVM-side, no Python per row)
* ``operators`` - reusable DataFrame -> DataFrame operators (cleaning, top-k,
  medians, running sums, event-time windows, keyed state)
* ``streaming`` - helpers to run Structured Streaming jobs to completion with
  checkpoints, so a stopped job resumes where it left off
* ``plans``     - the jobs themselves, one function ``(spark, root)`` per query,
  where ``root`` is a folder holding one Parquet file per input table
"""

__version__ = "0.1.0"
