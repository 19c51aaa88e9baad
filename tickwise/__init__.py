"""tickwise: Spark-native feature, scoring and drift jobs for keyed market-trade streams.

Every job is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune, push down and plan it. Modules:

- ``functions``  scalar column helpers (rounding, time parsing, symbols)
- ``sources``    declared-schema readers, trade-frame decoding, tick defaults, sinks
- ``operators``  trailing windows, throttling, online store, joins, labels,
                 metrics, drift tests, model lifecycle, training and scoring
- ``streaming``  Structured Streaming versions of the feature and scoring jobs
- ``plans``      end-to-end jobs over a folder of tables, one per named query
"""

__version__ = "0.1.0"
