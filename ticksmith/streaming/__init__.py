"""Streaming jobs over the tick topic and the dictionary changelog.

One query stamps each tick with the event-time clock; bars and alerts are streams over its table,
with their state in Spark's state store.  Output tables are written once per micro-batch, so a
restart from the checkpoint neither loses nor repeats rows.
"""
