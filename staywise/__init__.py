"""staywise: listing-rating data preparation and regression modelling on Spark.

The package turns raw short-term-rental listing snapshots into a numeric
feature table and fits, tunes and evaluates rating models on it.  Every step
is a Spark DataFrame job, so the same code runs on a laptop and on a cluster.

Sub-packages:

* ``functions``  - column expressions (parsing text, flags, dates, lists, hashing)
* ``sources``    - readers and writers (listing tables, versioned splits, run log)
* ``operators``  - DataFrame operators (dedupe, imputation, encoders, splits,
  scaling, least squares, boosting, metrics and diagnostics)
* ``plans``      - end-to-end recipes (preprocessing, training, sweeps, reports)
* ``streaming``  - Structured Streaming ingestion, dedupe and scoring
"""

__version__ = "0.1.0"
