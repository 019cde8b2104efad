"""fleetlake: vehicle telemetry analytics on Apache Spark.

Reads nested GPS and CAN-bus frames from Parquet tables, JSON-lines dumps or
message streams; splits each vehicle's history into journeys with distance and
fuel used; labels recurring routes with an MLlib classifier; raises
excessive-throttle and suspected fuel-theft alerts in batch and with Structured
Streaming; and serves stored journeys, alerts and frames by vehicle, id or
label.

Every job is a DataFrame plan: Spark does the scanning, shuffling, windowing
and aggregation.  Python runs only as Arrow-batched helpers where no built-in
expression exists (byte-level repair of invalid UTF-8, the per-vehicle state
step of the fuel stream).
"""

__version__ = "0.1.0"
