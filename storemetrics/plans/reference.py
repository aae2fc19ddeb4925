"""Reference SQL: each metric stated a second time, for DuckDB.

The files in ``sql/`` state what a metric returns as plain SQL over the five
tables registered as views under their names.  They use real outer joins
and separate period scans, so they check the one-pass period comparison and
the pre-aggregated joins of the Spark plans.  ``$AS_OF`` stands for the
reporting time.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from storemetrics.functions.periods import as_timestamp

# Metrics whose rows equal another metric's, and the SQL file stating them.
SAME_ROWS = {
    "jdbc_source": "category_revenue_share",
    "channel_purchase_share_stream": "channel_purchase_share",
    "activity_freshness_stream": "activity_freshness",
    "monthly_purchasing_members_stream": "monthly_buyers",
    "weekly_funnel_stream": "weekly_funnel_by_week",
}


def sql_names() -> list[str]:
    files = resources.files("storemetrics.plans").joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))


def reference_sql(name: str, as_of: dt.datetime | str) -> str:
    """The SQL stating metric ``name`` at reporting time ``as_of``."""
    if name == "page_snapshot":
        inner = reference_sql("category_revenue_share", as_of)
        stamp = as_timestamp(as_of).strftime("%Y-%m-%d %H:%M:%S")
        return f"SELECT *, TIMESTAMP '{stamp}' AS as_of FROM (\n{inner}\n)"
    file = SAME_ROWS.get(name, name)
    text = resources.files("storemetrics.plans").joinpath("sql", f"{file}.sql").read_text("utf-8")
    stamp = as_timestamp(as_of).strftime("%Y-%m-%d %H:%M:%S")
    return text.replace("$AS_OF", f"TIMESTAMP '{stamp}'").strip()


def reference_names() -> list[str]:
    """Every metric with reference SQL."""
    shared_only = {"activity_freshness", "monthly_buyers", "weekly_funnel_by_week"}
    return sorted((set(sql_names()) - shared_only) | set(SAME_ROWS) | {"page_snapshot"})
