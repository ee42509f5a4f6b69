"""shoplens: Spark jobs for an online shop's order, click and service-error events.

Raw topic records are decoded and typed into detail tables, aggregated over
watermarked sliding event-time windows into metric tables, turned into alerts
on fatal errors, and served to an operations dashboard as KPI tiles, trends,
freshness and latest-activity lists.  Every transformation is a plain
``DataFrame -> DataFrame`` function, so the same code runs on batch tables and
on Structured Streaming sources.
"""

__version__ = "0.1.0"
