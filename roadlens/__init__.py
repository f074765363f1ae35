"""roadlens: road-accident analytics on Spark.

The library turns raw accident records (typed tables, CSV exports and a change
feed of corrections) into yearly summaries, data-quality reports and report-ready
series. Every job is a composition of DataFrame operators built from Spark's own
expressions, so Catalyst can push filters and projections into the scan and
aggregate partially before each shuffle.

Layout:

* ``schemas``     -- column lists, types, flag names and stored-table contracts.
* ``sources``     -- table scans, CSV line parsing and sinks.
* ``functions``   -- Column-to-Column helpers (years, label tokens, distances).
* ``operators``   -- DataFrame-to-DataFrame building blocks.
* ``plans``       -- end-to-end jobs, one function per job.
* ``streaming``   -- Structured Streaming versions of the feed and CSV jobs.
"""

__version__ = "0.1.0"
