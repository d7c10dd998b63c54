"""sensorframe: Spark-native analytics for sensor, health, signal and text tables.

Every public function takes and returns Spark DataFrames (or Columns), so the
pieces compose with ``df.transform`` and leave planning to Catalyst.

Sub-packages:

* ``sources``   - readers with declared schemas (Parquet, CSV, JSON lines, streams).
* ``functions`` - Column builders: validity tests, moments, strict JSON fields,
                  hash sampling, number text.
* ``operators`` - DataFrame operators: statistics, quantiles, histograms, row
                  numbering, revisions, spectra, matrices, features, models, metrics.
* ``streaming`` - Structured Streaming jobs: alerts, ingestion, scoring.
* ``plans``     - ready-made jobs over the standard tables, one function per job.
"""

__version__ = "0.1.0"
