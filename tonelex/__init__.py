"""tonelex: market-impact lexicons from financial news, built on Spark.

The library turns a news feed, daily share prices and a company map into
daily positive and negative lexicons (the n-grams whose mentions preceded
the largest price rises and falls), and evaluates news-based models with
walk-forward splits.  Every function maps DataFrames to DataFrames; the
caller owns the SparkSession.

Subpackages:

* ``sources``   - fixed-schema readers, cleaning with quarantine, writers.
* ``functions`` - column-level text, date and class-label helpers.
* ``operators`` - DataFrame operators: mentions, returns, windows, scoring,
  walks, features, models, evaluation and approximate statistics.
* ``plans``     - end-to-end plans composed from the operators.
* ``streaming`` - Structured Streaming jobs over the news feed.
* ``jobs``      - ready-to-run jobs of ``(spark, data_dir)`` with defaults.
"""

__version__ = "0.1.0"
