"""ticksmith: Spark-native processing of commodity-exchange tick feeds.

The library turns a raw tick topic and a contract-dictionary changelog into
minute bars, enriched bars, a daily per-exchange report with mergeable
quantile sketches, and price-limit and flash-crash alerts.  Every operator is a
``DataFrame -> DataFrame`` function, so the same code runs over a Parquet dump
of the topics (batch) and inside Structured Streaming micro-batches.

Packages:

* ``ticksmith.sources``   -- readers for the feeds and the stored report table
* ``ticksmith.functions`` -- column expressions (JSON coercion, time, sketch)
* ``ticksmith.operators`` -- the data work: decoding, bars, dictionary,
  enrichment, report, sketches, alerts, feed diagnostics
* ``ticksmith.plans``     -- whole batch jobs taking ``(spark, data_dir)``
* ``ticksmith.streaming`` -- the streaming jobs and their micro-batch state
* ``ticksmith.sinks``     -- Kafka, JDBC upsert and table writers
"""

__all__ = ["session"]
