"""Retail inventory analytics on Apache Spark: from CSV exports to KPIs, reports and plans."""
