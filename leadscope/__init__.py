"""leadscope: lead-quality analytics on Spark.

Lazy ``DataFrame -> DataFrame`` operators that enrich sales-lead records and report on
their quality: good-lead and closed rates, weekly trends and their significance,
segment rankings against the whole-table rate, traffic-restriction scenarios, revenue
projections, workbook ingest, exports and streaming upkeep.
"""

__version__ = "0.1.0"
