"""Retail member and sales metrics for a pet-supply shop, built on Spark DataFrames.

Every metric is a lazy DataFrame over five source tables (members, products,
purchases, member_actions, promotions).  Package layout:

- ``model``: table schemas, the ``Tables`` bundle, label domains and ``Segment``
- ``functions``: column expressions (periods, ages, labels, exact shares)
- ``sources``: loading and validating the source tables (files, catalog, JDBC)
- ``operators``: reusable DataFrame operators the metrics are built from
- ``plans``: the metrics themselves, the dashboard pages and the batch jobs
- ``streaming``: metrics maintained incrementally with Structured Streaming
"""

from storemetrics.model import Segment, Tables

__all__ = ["Segment", "Tables"]
