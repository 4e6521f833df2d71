"""roadwatch: highway position-report analytics on Spark DataFrames.

The package turns position reports (time, vehicle, speed, highway, lane,
direction, segment, position) into enforcement reports -- speed fines,
stopped-vehicle alerts and average-speed fines -- plus the traffic and
data-quality views a road operator needs around them.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same definitions run over a batch table or a Structured Streaming source.

Layout:

* ``roadwatch.functions``  -- column expressions (event time, floor division,
  average speed, line validation).
* ``roadwatch.operators``  -- the detectors and analytical views.
* ``roadwatch.sources``    -- table readers, raw-line validation, CSV sinks.
* ``roadwatch.plans``      -- whole jobs over a data folder (the three-report
  job, ledgers, idempotent ingest) and one runnable function per report.
* ``roadwatch.streaming``  -- the streaming detectors and their sinks.
"""

