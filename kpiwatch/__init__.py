"""kpiwatch: Spark jobs that find, locate and act on cell-site KPI degradations.

The package is organised by role:

* ``kpiwatch.sources``   - declared schemas, table readers and writers, event codecs.
* ``kpiwatch.functions`` - Column-level helpers (rounding, clipping, tiers, distances).
* ``kpiwatch.operators`` - DataFrame -> DataFrame operators: data quality, features,
  joins, alerting, evaluation, spatial roll-ups and reports.
* ``kpiwatch.detectors`` - distributed fit and score jobs for the anomaly detectors.
* ``kpiwatch.streaming`` - Structured Streaming versions of the online path.
* ``kpiwatch.plans``     - end-to-end jobs that read the raw tables from a folder and
  return a result DataFrame; each one is a named, runnable job.
"""

__version__ = "0.1.0"
