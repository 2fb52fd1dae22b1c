"""clickmetry: behavioural feature engineering and propensity scoring on Spark.

The library turns a raw click log, an anonymous user profile table and purchase
labels into per-user features, model inputs, evaluation reports and a
gradient-boosted purchase model, all as DataFrame and Spark ML jobs.

Layout:

* ``sources``    readers and writers with fixed schemas (Parquet and tab text)
* ``functions``  Column builders: parsing, path levels, calendar flags, key hash
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, behaviour
                 features, profile transforms, sampling, metrics, selection,
                 sketches, model training)
* ``plans``      the named jobs, each a function of (spark, tables_dir)
* ``streaming``  Structured Streaming jobs that keep tables current as the log
                 arrives
"""

from clickmetry.runtime import Period, JANUARY_2026

__all__ = ["Period", "JANUARY_2026"]
