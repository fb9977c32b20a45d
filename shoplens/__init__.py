"""Order analytics on Spark.

Cleans raw retail exports (customers, orders, order lines, product catalog),
joins them into a sales fact table, nests it into order documents and a
customer-product purchase graph, and answers revenue, ranking, repeat-purchase,
co-purchase, similarity and recommendation questions as DataFrame jobs.
"""

__all__ = ["jobs"]
