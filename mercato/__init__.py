"""mercato: batch analytics for online-marketplace data on Spark.

The library turns nine raw marketplace exports (orders, customers, sellers,
products, category translations, order items, payments, reviews and
geolocation samples) into a Bronze snapshot, two Silver tables and four Gold
marts, and derives headline KPIs, rankings, data-quality reports and further
marketplace analytics from them.

Every transformation is a plain ``DataFrame -> DataFrame`` function built from
Spark's own operators, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans the shuffles.  Functions that read or write storage take
their paths as arguments.
"""

__version__ = "0.1.0"
