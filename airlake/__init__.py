"""airlake: air-quality sensor analytics on Spark.

The package loads station metadata, archived per-station CSV readings and a
stream of latest-reading messages; validates, converts and deduplicates the
readings; builds a city-by-day pollution fact and a station reliability
dimension; evaluates declared column checks; and answers the dashboard and
analysis questions asked of those tables.

Layout:

* ``functions`` - column expressions and rule tables (units, bands, parsers).
* ``sources`` - readers for landed station pages, archive lines, latest
  responses and topic messages.
* ``operators`` - DataFrame -> DataFrame transforms: cleaning, marts, checks,
  reports, and the merge of batch with stream readings.
* ``streaming`` - message encoding/decoding and the restartable stream ingest.
* ``plans`` - table writes and the daily batch jobs that chain the operators.
"""

__version__ = "0.1.0"
