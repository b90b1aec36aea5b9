"""brassworks: order, inventory, purchasing and production jobs on Spark DataFrames.

The library works on the tables of a shop and back office that makes and sells
bathroom and kitchen goods: catalogue, stock, customers, sales orders, payments,
purchases, production runs, browser cart events and the raw log of API requests.

* ``brassworks.sources``   typed table scans, the request log reader, JSON export.
* ``brassworks.functions`` column expressions shared by all jobs (text keys,
  money, JSON numbers, dense ids, skew-safe running sums).
* ``brassworks.operators`` read-only reports and checks (catalogue, stock, sales,
  people, data quality, carts, stock admission).
* ``brassworks.plans``     bulk jobs that apply whole tables of requests and return
  new tables, one outcome per request and the rejected requests.
* ``brassworks.streaming`` restart-safe Structured Streaming versions of the jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
