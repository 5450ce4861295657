"""Sinks: Kafka topics, a JDBC upsert target and Parquet tables."""
