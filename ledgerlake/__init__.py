"""Spark-native lakehouse and credit-risk analytics for card and payment feeds.

The package is organised the way a Spark job is:

* ``sources``   -- fixed-schema readers for the raw feeds and the sinks that
  replace layer tables, reports and model artifacts;
* ``functions`` -- column expressions (parsing, trimming, money rounding,
  hashing, validity rules) that stay inside whole-stage codegen;
* ``operators`` -- DataFrame-in, DataFrame-out steps: layers, type-2 history,
  marts, quality checks, reconciliation, ranking metrics and models;
* ``plans``     -- end-to-end jobs of ``(spark, data_dir)`` that read the feeds,
  run the operators and write the outputs;
* ``streaming`` -- the same rules applied to the feed read as a stream.
"""

__version__ = "0.1.0"
