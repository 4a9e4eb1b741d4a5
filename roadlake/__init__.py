"""Land, publish, catalog and analyse vehicle and roadside telemetry on Apache Spark."""

__version__ = "0.1.0"
