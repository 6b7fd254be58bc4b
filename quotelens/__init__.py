"""quotelens: stock-quote analytics on Apache Spark.

The package turns stored index member-list pages and quote-service replies into
typed tables, stages quotes with calendar, location, volume and cap-weighted
index columns, and ranks stocks by value, traded volume and price change for
any day, week, month, quarter or year. Everything is expressed with DataFrame
operations so that Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["schemas"]
