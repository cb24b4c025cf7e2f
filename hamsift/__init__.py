"""hamsift: supervised SMS spam filtering on Spark.

The package loads labelled message text, splits it reproducibly, turns text into
hashed term counts, trains and tunes naive Bayes, logistic regression and
multilayer perceptron classifiers, scores live inbound traffic, folds user spam
reports into labels, and reports accuracy and F1 as DataFrames.

Layout:

- ``functions``: column expressions (tokens, label parsing, token hashing, metrics).
- ``operators``: DataFrame-to-DataFrame steps (corpus cleaning, splits, features,
  models, tuning, inbound scoring, report resolution).
- ``sources``: CSV ingest and export, table staging, a keyed upsert table.
- ``streaming``: Structured Streaming jobs over the inbound feed and reports.
- ``plans``: whole jobs, one function per named query, taking ``(spark, data_dir)``.

``python -m hamsift <job> <data_dir> <output>`` runs one job and stores its result.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
