"""DataFrame -> DataFrame operators of the telemetry domain."""
