"""retailkit: a PySpark library for a retail analytics pipeline.

Landing files (customer and product CSV lines, order JSON documents) are loaded into raw
tables, cleaned into validated tables, kept current by streaming upserts, modelled as a
star schema and summarised as KPIs and reports, all with Spark's built-in expressions.
"""

__version__ = "0.1.0"
