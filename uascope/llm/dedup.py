"""Near-duplicate groups by one-permutation MinHash, banded buckets and star-shaped links.

Each text becomes the set of its hashed word shingles.  One hash per shingle is dealt over
``bands * rows`` bins; the least value of each bin is the signature, and an empty bin
borrows from a bin that a hash of its own number picks (optimal densification).  Texts that
agree on a whole band share a bucket.  A bucket links its members to one centre only, the text
that shares buckets with most others, so a bucket of n texts costs n pairs.  Every pair is
confirmed on the full shingle sets.

Members of a bucket may be alike although neither is like the centre, or only one is.  Such
texts share much of what they differ in from the centre.  A join on those differences finds
them, so that no link between members of a bucket is missed and a family of variants is not
compared pair by pair.

Texts with equal sets are folded into one before any pairing, so large groups of copies
cost one row each.  All state between steps is written to the shared work folder.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uascope.llm.text import lower_ascii, plain, stage, window_hashes, words

EMPTY = np.uint64(2**64 - 1)
SUMMARY = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(hashes: np.ndarray, lengths: np.ndarray, bins: int) -> np.ndarray:
    """The densified signature of each set; ``hashes`` holds the sets one after another."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    least = np.full(len(lengths) * bins, EMPTY)
    np.minimum.at(least, owner * bins + (hashes % np.uint64(bins)).astype(np.int64), mixed(hashes))
    least = least.reshape(len(lengths), bins)
    filled, dense, attempt = least != EMPTY, least.copy(), 0
    row, column = np.nonzero(~filled & (lengths > 0)[:, None])
    while len(row):
        attempt += 1
        donor = (mixed(column.astype(np.uint64) + np.uint64(attempt << 20)) % np.uint64(bins)).astype(np.int64)
        found = filled[row, donor]
        dense[row[found], column[found]] = least[row[found], donor[found]]
        row, column = row[~found], column[~found]
    return dense


def band_hashes(dense: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of a signature; it also depends on which band it is."""
    parts = dense.reshape(len(dense), bands, rows)
    total = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(rows):
        total = mixed(total ^ parts[:, :, k]) + np.uint64(k)
    return total


def _summaries(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch.column("hashes")
            lengths = sets.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            hashes = sets.flatten().to_numpy().view(np.uint64)
            owner = np.repeat(np.arange(len(lengths)), lengths)
            keys = []
            for salt in (1, 2):  # order does not matter in a sum, so equal sets have equal keys
                key = np.zeros(len(lengths), np.uint64)
                np.add.at(key, owner, mixed(hashes + np.uint64(salt)))
                keys.append(pa.array(key.view(np.int64)))
            found = band_hashes(signatures(hashes, lengths, bands * rows), bands, rows).view(np.int64)
            offsets = pa.array(np.arange(len(lengths) + 1, dtype=np.int32) * bands)
            lists = pa.ListArray.from_arrays(offsets, pa.array(found.reshape(-1)))
            columns = [batch.column("doc_id"), pa.array(lengths), *keys, lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def components(links: DataFrame) -> DataFrame:
    """Each node of the undirected links (a, b) with the smallest node it can reach.

    Labels move along the links and then jump to the label of their label, so long chains
    take a logarithmic number of rounds.
    """
    both = stage(links.union(links.select("b", "a")).distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("root")), "labels")
    before = None
    while before != (now := labels.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]):
        before = now
        seen = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "root")
        spread = stage(seen.union(labels).groupBy("node").agg(F.min("root").alias("root")), "labels")
        onward = spread.select(F.col("node").alias("root"), F.col("root").alias("next"))
        labels = stage(spread.join(onward, "root").select("node", F.col("next").alias("root")), "labels")
    return labels


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Each text's distinct hashed shingles, lower-cased from A to Z."""
    tokens = words(lower_ascii(plain(F.col(text_col))))
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.array_distinct(window_hashes(tokens, shingle_words)).alias("hashes")
    )


def _similar(common: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * common >= percent * (n + m - common)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    rows: int = 7,
    miss: float = 1e-5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest id
    reachable through links) and kept (whether the row bears that id).

    Ids are integers.  A text with fewer words than a shingle is one shingle; a NULL, empty
    or blank text has none and is linked with nothing.  Rows that repeat an id count as one
    document.  A row without an id is linked with nothing, has no component and is kept.
    An empty table gives an empty result, and other columns of ``docs`` are not looked at.
    """
    # A pair at the threshold agrees on a band of ``rows`` values with this chance; enough
    # bands leave it without any shared bucket with a chance of ``miss`` at most.
    agree = (percent / 100) ** rows
    bands = 1 if agree == 1 else math.ceil(math.log(miss) / math.log(1 - agree))
    sets = shingle_sets(docs, id_col, text_col, shingle_words)
    summary = stage(sets.mapInArrow(_summaries(bands, rows), SUMMARY), "signatures")
    usable = summary.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    folded = stage(
        usable.groupBy("set_a", "set_b").agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
        ),
        "distinct-sets",
    )
    roots = _linked(docs, folded, shingle_words, percent, id_col, text_col)
    named = stage(
        folded.select("set_a", "set_b", "node").join(roots, "node", "left")
        .select("set_a", "set_b", F.coalesce("root", "node").alias("component")),
        "components",
    )
    joined = summary.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component")).otherwise(F.col("doc_id"))
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _linked(docs, folded, shingle_words, percent, id_col, text_col) -> DataFrame:
    """The nodes of ``folded`` that have a confirmed link, each with its root."""
    entries = folded.select("node", F.explode("bands").alias("bucket"))
    shared = stage(entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    entries = stage(entries.join(shared, "bucket"), "entries")
    central = entries.groupBy("node").agg(F.sum("size").alias("weight"))  # what a family varies is in most of its buckets
    centres = entries.join(central, "node").groupBy("bucket").agg(F.max(F.struct("weight", -F.col("node"), F.col("node").alias("a"))).alias("top"))
    centres = stage(centres, "centres")
    # A centre gives way to the best one of its own buckets, so that a whole family has the same.
    better = entries.join(centres, "bucket").groupBy("node").agg(F.max("top")["a"].alias("a"))
    centres = centres.select("bucket", F.col("top.a").alias("node")).join(better, "node").select("bucket", "a")
    pairs = stage(entries.join(centres, "bucket").where("node <> a").select("a", F.col("node").alias("b")).distinct(), "stars")
    chosen = stage(entries.select("node").distinct(), "candidates")
    texts = docs.join(chosen, docs[id_col].cast("long") == chosen["node"], "left_semi")
    sets = stage(shingle_sets(texts, id_col, text_col, shingle_words), "sets")

    left, right = sets.select(F.col("doc_id").alias("a"), F.col("hashes").alias("x")), sets.select(F.col("doc_id").alias("b"), F.col("hashes").alias("y"))
    arms = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size("x").alias("n_a"), F.size("y").alias("n_b"), F.array_except("y", "x").alias("new"), F.array_except("x", "y").alias("gone")
    )
    linked = _similar(F.col("n_b") - F.size("new"), F.col("n_a"), F.col("n_b"), percent)
    arms = stage(arms.select("a", "b", "n_a", "n_b", linked.alias("linked"), F.concat("new", "gone").alias("apart")), "arms")
    links = arms.where("linked").select("a", "b")
    roots = components(links)
    found = stage(_links_between_arms(arms, roots, percent), "links")
    return roots if found.isEmpty() else components(links.union(found))


def _links_between_arms(arms: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between texts that were compared with one centre but are in different groups.

    ``apart`` holds the shingles in which a text and its centre differ; what two texts do not
    share there is all in which they differ.  One of the two is ``far``: not linked with the
    centre, and so further from it than linked texts may be apart.  The other must then share
    more than about half of its own differences.  If both are far, the one that differs less
    must share all but a few.  Whatever part of its differences is larger than what it may have
    alone holds a shared one, so it is enough to look for the rarest ones.
    """
    rooted = arms.join(roots.withColumnRenamed("node", "b"), "b", "left").withColumn("root", F.coalesce("root", "b"))
    rooted = stage(rooted.withColumn("differ", F.size("apart")), "rooted-arms")
    several = rooted.groupBy("a").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("linked").alias("all_linked"))
    members = stage(rooted.join(several.where("low < high AND NOT all_linked").select("a"), "a"), "open-arms")
    most = (100 - percent) / (100 + percent)  # linked texts differ in at most this share of their joint sizes
    shared = F.floor((F.col("differ") + most * (F.col("n_a") - F.col("n_b"))) / 2 - 1e-9)  # they share more than this
    spare = F.col("n_b") * ((100 - percent) / (2 * percent))  # what the nearer of two far texts may have alone
    shared = F.when(F.col("linked"), shared).otherwise(F.greatest(shared, F.ceil(F.col("differ") - spare - 1e-9) - 1))
    often = members.where("NOT linked").select("a", F.explode("apart").alias("shingle")).groupBy("a", "shingle").agg(F.count("*").alias("n"))
    asked, held = F.col("differ") - shared, F.floor(spare * 2 + 1e-9) + 1  # so many of the rarest hold a shared one
    arm = ["a", "b", "root", "linked", "differ", "n_b"]
    own = members.select(*arm, asked.cast("int").alias("asked"), held.cast("int").alias("held"), F.explode("apart").alias("shingle"))
    own = own.join(often, ["a", "shingle"], "left").groupBy(*arm, "asked", "held").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle"))).alias("rarest")
    )
    # Both arms have their shingles in one order, so behind the first that they share lies all else that they share.
    own = own.select(*arm, "asked", "held", F.posexplode("rarest").alias("place", "of")).withColumn("behind", F.col("differ") - F.col("place"))
    own = own.where("of.n > 0 AND (place < asked OR (NOT linked AND place < held))")
    own = stage(own.select(*arm, "asked", "held", "place", "behind", "of.shingle"), "rarest-shingles")
    near = own.where("place < asked").select(*arm, "behind", "shingle")
    far = own.where("NOT linked AND place < held").select("a", "shingle", *(F.col(c).alias(f"far_{c}") for c in ("b", "root", "differ", "n_b", "behind")))
    fewest = F.col("far_differ") + F.col("differ") - 2 * F.least("far_behind", "behind")
    near_enough = _similar((F.col("far_n_b") + F.col("n_b") - fewest) / 2, F.col("far_n_b"), F.col("n_b"), percent)
    apart = (F.col("far_root") != F.col("root")) & (F.col("linked") | (F.col("far_differ") >= F.col("differ")))
    met = far.join(near, ["a", "shingle"]).where(apart & near_enough).select("a", F.col("far_b").alias("far"), "b")
    met = stage(met.distinct(), "met-arms")
    sides = [members.select("a", F.col("b").alias(name), F.col("n_b").alias(f"n_{name}"), F.col("apart").alias(f"apart_{name}")) for name in ("far", "b")]
    both = met.join(sides[0], ["a", "far"]).join(sides[1], ["a", "b"])
    differ = F.size("apart_far") + F.size("apart_b") - 2 * F.size(F.array_intersect("apart_far", "apart_b"))
    alike = _similar((F.col("n_far") + F.col("n_b") - differ) / 2, F.col("n_far"), F.col("n_b"), percent)
    return both.where(alike).select(F.col("far").alias("a"), "b").distinct()


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """Keep one document of each near-duplicate group, with the columns it came with.

    Takes the settings of :func:`near_duplicates`.  Of rows that repeat an id one stays;
    rows without an id all stay.
    """
    groups = near_duplicates(docs, id_col=id_col, **settings)
    # Most documents stay, so the few others are looked up: a small table need not move the texts.
    others = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count_if("kept").alias("rows_kept")).where("rows_kept <> 1")
    others = stage(others, "dropped-or-repeated")
    own_id = docs[id_col].cast("long")
    dropped, repeated = others.where("rows_kept = 0").select("doc_id"), others.where("rows_kept > 1").select("doc_id")
    joined = docs.join(dropped, own_id == dropped["doc_id"], "left_anti")
    if repeated.isEmpty():
        return joined
    again = own_id == repeated["doc_id"]
    return joined.join(repeated, again, "left_anti").union(joined.join(repeated, again, "left_semi").dropDuplicates([id_col]))
