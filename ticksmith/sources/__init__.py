"""Readers for the tick topic, the dictionary changelog and the report table."""

from ticksmith.sources.feeds import (
    FEED_SCHEMA,
    REPORT_SCHEMA,
    distinct_records,
    read_contract_feed,
    read_feed_stream,
    read_kafka_stream,
    read_report_store,
    read_session_calendar,
    read_tick_feed,
    spread_input,
)

__all__ = [
    "FEED_SCHEMA", "REPORT_SCHEMA", "distinct_records", "read_contract_feed",
    "read_feed_stream", "read_kafka_stream", "read_report_store", "read_session_calendar",
    "read_tick_feed", "spread_input",
]
