"""Retail sales warehouse on Spark.

Turns a retail chain's raw, all-text landing feeds (customers, cities, stores,
sellers, managers, products, orders, order lines and deliveries) into two star
schemas:

* a surrogate-key warehouse rebuilt in full (``estrela.plans.warehouse``), and
* a natural-key presentation layer loaded by Type 1 upserts
  (``estrela.plans.presentation``),

plus data-quality checks, sales reports, approximate dashboards, simple models
and streaming jobs that keep the fact current as feed batches land.

Every transformation is a DataFrame -> DataFrame function built from Spark's
built-in expressions; I/O sits at the edges (``estrela.sources``).
"""

__version__ = "0.1.0"
