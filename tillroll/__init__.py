"""tillroll: a retail invoice warehouse built on Spark.

Raw invoice lines are deduplicated, modelled as a star schema (customer,
product and date dimensions around an invoice-line fact) and summarised into
reports, with data-quality checks gating each layer. Ingest jobs parse and
repair delivered CSV and JSON files, and streaming jobs keep results current
as deliveries arrive. Everything is expressed with Spark DataFrames so the
same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
