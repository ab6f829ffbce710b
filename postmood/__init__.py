"""Sentiment analytics over short social posts, built on Spark DataFrames.

The package selects posts from a landed feed by language and topic keywords,
publishes them as JSON messages, decodes and cleans their text, scores it
against a sentiment lexicon, stores the enriched rows and reports label
shares, daily statistics, examples and frequent words and phrases.  Every
step is a plain ``Column -> Column`` or ``DataFrame -> DataFrame`` function,
so batch jobs and Structured Streaming queries share the same code.

Sub-packages:

* ``functions`` -- column expressions: text cleaning, JSON, dates, labels.
* ``operators`` -- DataFrame transformations: rules, scoring, enrichment,
  reports, word statistics, human ratings, the text classifier.
* ``sources``   -- reading the landed tables and the post store, and the
  replay-safe store writer.
* ``streaming`` -- the continuous ingest, enrich and summary queries.
* ``plans``     -- ready-made jobs over a folder of tables; each takes
  ``(spark, data_dir)`` and returns a DataFrame.
"""

__version__ = "0.1.0"
