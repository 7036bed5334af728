"""panewise: event-time windows, triggers and late-data audits on Spark.

Keyed events reach a stream out of order.  Given a windowing policy
(fixed or session windows, early / on-time / late / count triggers and an
allowed lateness) and the stream's watermark log, panewise computes which
results ("panes") are emitted, when, how many events each holds, and which
events were lost -- on recorded tables with DataFrame operators, and live
with Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
