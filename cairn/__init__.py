"""cairn: Spark-native feature engineering and model evaluation.

The package turns raw competition-style tables (event logs, baskets, bookings,
access requests, trips, posts, question pairs, defect masks, schedules) into
features, encodings, metrics and model outputs, expressed as DataFrame plans
that Spark can run on a cluster.

Layout:
  sources/    readers and writers with declared schemas
  functions/  Column-level helpers (calendar, geometry, text, ciphers, runs)
  operators/  reusable DataFrame -> DataFrame operators (windows, encoders,
              metrics, masks, models)
  plans/      whole jobs per domain, each taking (spark, data_dir)
  streaming/  restart-safe Structured Streaming jobs
"""

__version__ = "0.1.0"
