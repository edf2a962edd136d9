"""delaycast: arrival-delay analytics for airline on-time records on Spark.

The package reads delivered flight lines and the airport lookup, cleans and
enriches them into a model table, trains and compares regressions of arrival
delay, profiles data quality and keeps tables current from landing files and
the live take-off feed.

Subpackages:

- ``sources``: readers for flight files, the airport lookup and the feed.
- ``functions``: Column expressions for parsing text and scheduled times.
- ``operators``: DataFrame-to-DataFrame steps (typing, cleaning, joins,
  encoding, splitting, models, quality checks, sketches, merges).
- ``plans``: whole jobs over a data folder, composed from the operators.
- ``streaming``: Structured Streaming jobs over landing files and the feed.
"""

__version__ = "0.1.0"
