"""Bounded samples of labelled documents for fitting small models on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Of texts with more bytes than this, samples hold a span, so that a sample's size in memory is bounded too.
LONGEST_SAMPLED = 200_000
#: Characters of such a span; they have at most LONGEST_SAMPLED bytes.
SPAN = LONGEST_SAMPLED // 4


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int) -> tuple[pa.Table, dict]:
    """About per_label documents of each label (all, if there are fewer) and the number of rows per label.

    labels has doc_id and label. Rows are chosen by a hash of doc_id, so the same documents are taken
    each time. The chosen ids are few and are broadcast; texts are read once. The result is ordered.
    A text over LONGEST_SAMPLED bytes gives SPAN characters from a place that the hash chooses.
    """
    counts = {r["label"]: r["count"] for r in labels.filter("label is not null").groupBy("label").count().collect()}
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("label") == F.lit(label), F.lit(per_label / count)).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = labels.filter(place < share).dropDuplicates(["doc_id"])
    start = F.pmod(F.xxhash64("doc_id", F.lit("span")), F.length("text") - SPAN + 1).cast("int") + 1
    text = F.when(F.octet_length("text") <= LONGEST_SAMPLED, F.col("text")).otherwise(F.substring("text", start, F.lit(SPAN)))
    texts = documents.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id")
    table = texts.select("doc_id", text.alias("text"), "label").toArrow()
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")]), counts
