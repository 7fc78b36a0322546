"""tessera: Spark jobs for machine-learning data work.

The package turns the raw inputs of an ML workflow (labelled photos and their
local descriptors, video keypoints, visual question answering records, an
embedding store, vector text files, model files, phone question logs, a
scoring server's request log and batch label scores) into features, splits,
samples, trained Spark ML models, scores and quality reports.

Layout:

* ``tessera.sources``   readers and writers (text vectors, image listings,
  feature and model stores, stage reuse, text sinks).
* ``tessera.functions`` column expressions (tokenizing, label clean-up,
  array maths, JSON fields, dates).
* ``tessera.operators`` DataFrame -> DataFrame operators (ordinals, splits,
  vocabularies, metrics, nearest-centre search, video, models).
* ``tessera.plans``     whole jobs over a folder of tables, one function per
  report, each taking ``(spark, tables_dir)``.
* ``tessera.streaming`` Structured Streaming jobs over growing logs.
"""

__all__ = ["session", "tables"]
