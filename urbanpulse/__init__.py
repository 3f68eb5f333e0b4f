"""urbanpulse: Spark-native analytics for urban sensor feeds.

Road-traffic loop counters, NO2 monitoring stations and weather stations
deliver messy delimited text and loosely structured documents.  This package
turns those feeds into typed readings and answers the usual questions about
them (per-sensor and calendar means, extremes, peak days and hours, weekday
profiles, traffic-versus-pollution correlation) as plain DataFrame
transformations built from Spark's own expressions, so Catalyst plans and
distributes every step.

Layout:

* ``functions``  column expressions: field splitting, lenient number and
  time parsing, calendar buckets, text formatting of results.
* ``sources``    readers for line tables, text folders and document tables,
  and the sinks that write results back out.
* ``operators``  reusable DataFrame -> DataFrame steps: validity rules,
  grouped means, peaks, extremes, de-duplication, correlation, data-quality
  counts.
* ``plans``      the named jobs, each a function of ``(spark, base_dir)``.
* ``streaming``  incremental versions of the ingest and the running means.
"""

__version__ = "0.1.0"
