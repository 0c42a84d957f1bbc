"""queuelens: hourly call-centre queue KPIs on Spark.

Per-agent interval counters from an ACD statistics store are rolled up into
hourly KPI rows (call volumes, handling and wait times, occupancy and manual
outbound activity), loaded incrementally into an append-only KPI table using
per-queue high-water marks, checked against a roster of known agents, and kept
current with Structured Streaming.

Subpackages:

* ``functions``  -- Column -> Column helpers (time buckets, zone shifts, exact rounding, text cleaning)
* ``sources``    -- readers and writers: counters, KPI table, roster, saved query responses
* ``operators``  -- DataFrame -> DataFrame building blocks (filters, KPIs, keys, marks, diagnostics)
* ``plans``      -- end-to-end loads composed from the operators
* ``streaming``  -- Structured Streaming versions of the live views
* ``jobs``       -- one ``(spark, data_dir)`` entry point per report or load
"""

__version__ = "0.1.0"
