"""tally: product analytics on Spark.

Plain functions from DataFrames to DataFrames for experiment analysis (A/A and
A/B tests on click-through rate), metric monitoring with rolling interquartile
alerts (batch and Structured Streaming), a weekly engagement report, a daily
sliced-metrics ETL, grocery-delivery order KPIs, and game cohort retention and
revenue.

Layout:

- ``tally.sources``   declared table schemas, readers and writers
- ``tally.functions`` column expressions: time buckets, exact rounding, p-values, seeded draws
- ``tally.operators`` reusable relational building blocks (binning, top-k, rank joins,
  rolling windows, distributed exact medians and prefix sums)
- ``tally.plans``     the analytics, composed from the operators
- ``tally.streaming`` the continuous form of the monitoring plans
- ``tally.jobs``      runnable jobs: read the tables of a folder, run a plan, write results
"""

__version__ = "0.1.0"
