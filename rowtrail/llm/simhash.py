"""Near-duplicate documents by 64-bit text fingerprints that differ in a few bits.

A fingerprint bit is 1 if it is set in over half of the hashes of the text's word
shingles. Two fingerprints that differ in at most ``bits`` places are linked; a group
is everything reachable through links.

Finding the links: cut the 64 bits into so few segments (``bits // 2 + 1``) that one
of them differs by at most one bit. Index each segment once for each of its
positions with that bit deleted; two segments that differ in at most one bit then
share a deletion variant, which an equality join finds, and the whole distance is
verified in the join. Exact copies share a fingerprint and are folded before the
join, so only distinct fingerprints meet. At most
C(64,1) + ... + C(64,bits) distinct fingerprints lie within reach of one of them,
however many copies a document has.

All joins are by shuffle (``hint("merge")``): no table here has a bounded size, so none is
gathered on the driver to be broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtrail.llm.components import components
from rowtrail.workspace import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

#: Bits of each byte value, highest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
#: Shingles counted at once, which bounds the memory of a very long text.
_BLOCK = 1 << 18


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one whole text, as an unsigned number; 0 without a word."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    stops = ends.tolist()[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    total = np.zeros(64, np.int64)
    for at in range(0, len(stops), _BLOCK):
        hashes = [digest(line[a:b], HASH_SEED) for a, b in zip(starts[at : at + _BLOCK], stops[at : at + _BLOCK])]
        octets = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        total += (np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BITS).ravel()
    return int.from_bytes(np.packbits(2 * total > len(stops)).tobytes(), "big")


def fingerprint_column(text: Column | str, shingle: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a signed long; null texts have fingerprint 0."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return prints(text)


def near_fingerprints(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values of ``fingerprint`` within ``bits`` bits."""
    if not 0 <= bits <= 10:
        raise ValueError("bits must be from 0 to 10")
    parts = bits // 2 + 1
    edges = [64 * i // parts for i in range(parts + 1)]
    variants = []
    for low, high in zip(edges, edges[1:]):
        for bit in range(low, high):
            rest = ((1 << high) - (1 << low)) & ~(1 << bit)
            rest -= (rest >> 63) << 64  # as a signed long
            part = F.col("fingerprint").bitwiseAND(F.lit(rest).cast("long"))
            variants.append(F.struct(F.lit(bit).alias("bit"), part.alias("rest")))
    indexed = prints.select("fingerprint").distinct().select("fingerprint", F.inline(F.array(*variants)))
    # Equal segments meet in all their variants and count only in the first of them.
    near = F.expr(
        f"a.fingerprint < b.fingerprint AND bit_count(a.fingerprint ^ b.fingerprint) <= {bits}"
        f" AND (a.bit IN ({', '.join(map(str, edges[:-1]))}) OR getbit(a.fingerprint ^ b.fingerprint, a.bit) = 1)"
    )
    # The index is many times the size of its input, from which Spark would take it for small enough to broadcast.
    a, b = indexed.alias("a"), indexed.alias("b").hint("merge")
    return (
        a.join(b, (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest")) & near)
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
        .distinct()
    )


def near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Group the documents (doc_id, text) whose fingerprints link.

    Returns one row for each input row: doc_id, fingerprint (16 hex digits) and
    component_id, the least doc_id of the group. Texts without a word (null or empty)
    have fingerprint zero and link like any other. A null doc_id is never a
    component_id unless its whole group has none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint_column("text", shingle).alias("fingerprint")).checkpoint()
    found = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    linked = components(near_fingerprints(found, bits))
    # Only linked fingerprints need another name than their own least doc_id.
    rooted = found.join(linked.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint").checkpoint()
    named = rooted.groupBy("root").agg(F.min("least").alias("named"))
    named = rooted.join(named.hint("merge"), "root").select("fingerprint", "named")
    groups = found.join(named.hint("merge"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("named", "least").alias("component_id")
    )
    return prints.join(groups.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Keep one document, the one with the least doc_id, of each group of near copies.

    Rows that share a doc_id are one document and leave one row. A row without a
    doc_id cannot be named as a copy and stays.
    """
    keepers = near_copies(docs, shingle, bits).select(F.col("component_id").alias("doc_id")).distinct().hint("merge")
    kept = docs.join(keepers, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))
