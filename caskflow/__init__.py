"""caskflow: retail sales, purchasing and stock analytics on Spark DataFrames.

The library turns raw point-of-sale, purchase-order, invoice, price-list and
shelf-count exports into typed tables, audits them, resolves product
identities and derives reports, marts, rule-based recommendations and a
revenue trend forecast.  Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst plans the work and
the same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
