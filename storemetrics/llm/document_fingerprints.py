"""Fingerprints of documents beside those of an edited copy and of the next document."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.llm.id_ranges import range_of, range_starts, tasks_for
from storemetrics.llm.minhash import fingerprint, likeness

#: Text of a range of documents.
RANGE_BYTES = 4 << 20
RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def fingerprint_documents(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """MinHash fingerprints, and how alike they find an edited copy and the next document.

    The edited copy has the last quarter of the code points replaced by the
    first as many of the next document by ascending doc_id, or by all it has;
    after the last document comes the first.  A null text counts as empty.
    Rows with the same doc_id follow each other by text; null ids come last.

    Documents are dealt into ranges of doc_id.  The first document of a range
    also visits the range before it, so each text is shuffled once.
    """
    starts = range_starts(docs, range_bytes)
    ranges = max(1, len(starts))
    own = range_of(starts, F.col("doc_id").cast("long"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), own.alias("own"))
    if starts:
        visits = F.when(F.col("doc_id").isin(starts), F.array("own", (F.col("own") + F.lit(ranges - 1)) % ranges))
        rows = rows.select("*", F.posexplode(F.coalesce(visits, F.array("own"))).alias("guest", "range"))
    else:
        rows = rows.select("*", F.lit(0).alias("guest"), F.col("own").alias("range"))

    def compare(group: pa.Table) -> pa.Table:
        texts = group["text"].to_pylist()
        ids = [(x is None, x or 0) for x in group["doc_id"].to_pylist()]
        guest = group["guest"].to_numpy()
        order = sorted(range(len(texts)), key=lambda i: (ids[i], texts[i]))
        home = [i for i in order if not guest[i]]
        after = next((i for i in order if guest[i]), home[0] if home else None)
        marks = {i: fingerprint(texts[i]) for i in [*home, after] if i is not None}
        found: dict[str, list] = {k: [] for k in ("n_chars", "sha", "edited", "next")}
        for i, j in zip(home, [*home[1:], after], strict=True):
            tail = len(texts[i]) // 4
            edited = texts[i][: len(texts[i]) - tail] + texts[j][:tail]
            found["n_chars"].append(len(texts[i]))
            found["sha"].append(sha256(edited.encode()).hexdigest())
            found["edited"].append(fingerprint(edited))
            found["next"].append(marks[j])
        prints = [marks[i] for i in home]
        return pa.table({
            "doc_id": group["doc_id"].take(pa.array(home, pa.int64())),
            "n_chars": pa.array(found["n_chars"], pa.int64()),
            "edited_sha256": pa.array(found["sha"], pa.string()),
            "fingerprint": pa.array(prints, pa.string()),
            "edited_fingerprint": pa.array(found["edited"], pa.string()),
            "near_edited": pa.array(likeness(prints, found["edited"]), pa.float64()),
            "near_next": pa.array(likeness(prints, found["next"]), pa.float64()),
        })

    return rows.repartition(tasks_for(ranges), "range").groupBy("range").applyInArrow(compare, RESULT)
