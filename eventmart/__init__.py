"""eventmart: declarative product-event analytics on Spark.

Declare events, event groups and metric pipelines; validate and land JSON
events, stage them into typed tables, sequence them within sessions, and build
metric tables that refresh incrementally, in batch or with Structured
Streaming. See ``eventmart.plans`` for ready jobs and ``eventmart.operators``
for the building blocks.
"""

__version__ = "0.1.0"
