"""Market-basket analytics and per-customer product recommendation on Spark.

The package turns raw till feeds, web orders and a product taxonomy into
association rules, customer-interest and product-affinity vectors, cosine
scores and diversified top-N recommendation lists. Every step is a
``DataFrame -> DataFrame`` function built from Spark SQL column expressions,
so Catalyst plans the whole job and the work stays in the JVM.

Modules:

* :mod:`cartwise.sources` -- reading and cleaning the raw tables, writing results.
* :mod:`cartwise.functions` -- reusable column expressions (text cleaning, ordering).
* :mod:`cartwise.operators` -- the relational building blocks (baskets, rules,
  vectors, scoring, reports).
* :mod:`cartwise.plans` -- end-to-end jobs wired from the operators.
* :mod:`cartwise.streaming` -- Structured Streaming versions of the ingest and
  counting jobs.
"""

from cartwise.plans.model import RecommenderParams

__all__ = ["RecommenderParams"]
