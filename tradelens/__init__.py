"""tradelens: cross-border shipment compliance analytics on Apache Spark.

The package reads seven raw extracts (trading, logistics, product master, risk
positions, shipment costs and two tariff masters), standardises them into typed
"silver" tables and computes the compliance reports built on them: trade
overview, customs document completion, bill-of-lading and letter-of-credit
monitoring, HS-code governance, landed cost and duty exposure, free-trade
savings and a Red/Amber/Green trade risk score.

Every operator is a pure function from DataFrames to a DataFrame built from
native Spark expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans joins and aggregates for the cluster it runs on.
"""

__version__ = "0.1.0"
