"""gridstats: carbon-intensity analytics for hourly electricity-grid readings on Spark.

The library turns landed per-zone reading files into typed tables, computes
yearly, monthly, daily and hourly statistics per country and zone, ranks the
most and least carbon-intensive months, reshapes results to and from
long-format dashboard points, and summarizes benchmark run logs.  Every job
is a lazy DataFrame plan built from Spark's own operators, so Catalyst prunes
columns, pushes filters into the scans and runs aggregations map-side.

Layout:

* ``gridstats.functions`` - column expressions (time parsing, exact means,
  CSV line splitting).
* ``gridstats.sources``   - readers and writers with declared schemas.
* ``gridstats.operators`` - reusable DataFrame operators (summaries, ranking,
  latest-version selection, upserts, points, quantiles, gaps).
* ``gridstats.plans``     - the named reports and jobs, each callable as
  ``run_<name>(spark, tables_dir)``.
* ``gridstats.streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
