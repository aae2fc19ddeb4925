"""Cleaned copies of the source tables."""

from __future__ import annotations

from conftest import data_dir
from storemetrics.plans.cleaning import write_clean_sources
from storemetrics.sources.loader import load_folder


def test_cleaning_twice_changes_nothing_more(spark, tmp_path):
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    source = load_folder(spark, data_dir("odd"))
    first = {r.table_name: r for r in write_clean_sources(source, once).collect()}
    assert len(first) == 5 and any(r.rows_recoded for r in first.values())
    for name, table in source.as_dict().items():
        rows = table.collect()
        codes = {"members": ["gender"], "products": ["category"], "member_actions": ["action_type", "referrer"]}.get(name, [])

        def clean(row):
            new = row.asDict()
            for c in codes:
                if new[c] is not None:
                    new[c] = new[c].strip().upper() if c == "gender" else new[c].strip().lower()
            return tuple(new.values())

        assert (first[name].rows_read, first[name].rows_recoded) == (len(rows), sum(clean(r) != tuple(r) for r in rows))
        written = [tuple(r) for r in load_folder(spark, once).as_dict()[name].collect()]
        assert len(written) == len(set(written)) == first[name].rows_written
        assert set(written) == {clean(r) for r in rows}
    for r in write_clean_sources(load_folder(spark, once), twice).collect():
        assert (r.rows_read, r.rows_written, r.rows_recoded) == (first[r.table_name].rows_written,) * 2 + (0,)
