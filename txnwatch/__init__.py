"""Transaction monitoring on Apache Spark: fraud rules, alerts, reports, loads and streams."""
