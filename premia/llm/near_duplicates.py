"""Near-duplicate documents by min-max hashing.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; linked documents, directly or through others,
form one group.  How the links are found:

1. Each set gets a signature.  Every permutation of the hashed shingles gives
   two values, its minimum and its maximum, so 192 values cost 96 hash
   evaluations a shingle.  Both agree between two sets with a probability equal
   to their similarity.  Signature values form 32 bands of six, minima and
   maxima apart; a pair at similarity 0.8 shares no band once in 16,000 pairs.
2. Documents with equal sets go on as one.
3. In each band bucket, every set is compared with one centre, in full.
4. Sets of one neighbourhood that these links leave apart are then compared
   with all its others, block by block, inside tasks that give back links only.
5. Sets of a bucket that lie outside its centre's neighbourhood are compared in
   the same way with those of the bucket that are not close to the centre.
   So a large bucket neither writes out its pairs nor loses a link.

Words are maximal runs of characters other than blank, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm.components import components
from premia.llm.tables import among, documents, not_among, written
from premia.llm.words import joined_hashes, mix, texts, window_hashes, word_hashes

PERMUTATIONS = 96
BAND_ROWS = 6
#: Sets this similar to a bucket's centre count as one neighbourhood.
NEIGHBOURS = 0.5
BLOCK_SETS = 512


def shingle_set(text: bytes, k: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``k`` words; of the whole text when it has fewer words."""
    hashes = word_hashes(text.lower().split())
    if not len(hashes):
        return hashes
    return np.unique(window_hashes(hashes, min(k, len(hashes))) + np.uint64(min(k, len(hashes))))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of the min-max signature."""
    factors = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for start in range(0, len(shingles), 2048):
        permuted = np.multiply.outer(factors, shingles[start:start + 2048])
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    rows = np.concatenate([low, high]).reshape(-1, BAND_ROWS)
    keys = np.arange(len(rows), dtype=np.uint64)
    for column in rows.T:
        keys = joined_hashes(keys, column)
    return keys.view(np.int64)


SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def signatures(docs: DataFrame, k: int) -> DataFrame:
    """Per row: the set's size, a 128-bit fingerprint of the set, and its band keys (none for an empty set)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, bands = [], [], []
            for text in texts(batch.column(1)):
                shingles = shingle_set(text, k)
                sizes.append(len(shingles))
                with np.errstate(over="ignore"):
                    marks.append((int(mix(shingles).sum(dtype=np.uint64).view(np.int64)),
                                  int(mix(shingles * np.uint64(3)).sum(dtype=np.uint64).view(np.int64))))
                bands.append(band_keys(shingles) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array([m[0] for m in marks], pa.int64()),
                 pa.array([m[1] for m in marks], pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, SIGNATURES)


def shingle_table(docs: DataFrame, k: int) -> DataFrame:
    """(id, shingles): the full set of each document, as hashes."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([shingle_set(t, k).view(np.int64) for t in texts(part.column(1))],
                                              pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.mapInArrow(shingle, "id long, shingles array<long>")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, buckets, common, total): sizes of the intersection and the union of both sets."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", "buckets", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("both")).select(
        "a", "b", "buckets", "common", (F.col("both") - F.col("common")).alias("total"))


def _block_links(percent: int):
    """Within one block of strays and members: which parts of the neighbourhood a stray links."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        members, strays = rows[~rows.stray], rows[rows.stray]
        found: list[tuple[int, int]] = []
        if len(members) and len(strays):
            sizes = members.shingles.map(len).to_numpy()
            owner = np.repeat(np.arange(len(members)), sizes)
            shingles, place = np.unique(np.concatenate(members.shingles.to_list()), return_inverse=True)
            order = np.argsort(place, kind="stable")
            ends = np.cumsum(np.bincount(place, minlength=len(shingles)))
            starts = np.r_[0, ends[:-1]]
            parts = members.part.to_numpy()
            for own, part in zip(strays.shingles, strays.part):
                own = np.asarray(own)
                at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
                at = at[shingles[at] == own]
                lengths = ends[at] - starts[at]
                picks = np.repeat(starts[at] - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
                common = np.bincount(owner[order[picks]], minlength=len(members))
                near = 100 * common >= percent * (sizes + len(own) - common)
                found += [(part, other) for other in np.unique(parts[near]) if other != part]
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64").drop_duplicates()

    return link


def neighbourhood_members(areas: DataFrame, linked: DataFrame) -> DataFrame:
    """(area, id, part, stray) for areas that links leave in several parts; strays are outside the largest part."""
    members = areas.select("id", F.col("component").alias("area")).join(
        linked.select("id", F.col("component").alias("part")), "id", "left").withColumn("part", F.coalesce("part", "id"))
    parts = members.groupBy("area", "part").agg(F.count(F.lit(1)).alias("n"))
    main = parts.groupBy("area").agg(F.max(F.struct(F.col("n"), (-F.col("part")).alias("least"))).alias("main"),
                                     F.count(F.lit(1)).alias("parts")).where("parts > 1")
    return members.join(main, "area").select("area", "id", "part", (F.col("part") != -F.col("main.least")).alias("stray"))


def bucket_members(judged: DataFrame, linked: DataFrame, percent: int) -> DataFrame:
    """(area, id, part, stray) for band buckets with sets outside the neighbourhood of their centre.

    Let x and y be linked and x a stray, less than ``NEIGHBOURS`` similar to the
    centre.  Distances, one less the similarity, obey the triangle inequality, so
    y is less similar to the centre than ``NEIGHBOURS`` and the distance that a
    link allows.  Only such sets are members.
    """
    close = NEIGHBOURS + 1 - percent / 100
    members = judged.where(F.col("common") < F.col("total") * close).select(
        F.explode("buckets").alias("area"), F.col("a").alias("id"),
        (F.col("common") < F.col("total") * NEIGHBOURS).alias("stray"))
    return members.join(linked.select("id", F.col("component").alias("part")), "id", "left").select(
        "area", "id", F.coalesce("part", "id").alias("part"), "stray")


def stray_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the parts (a, b) into which first links have split each area.

    ``members`` has (area, id, part, stray).  Every stray is compared with all
    sets of its area.  Areas are dealt in blocks of about 512 sets on either
    side, which bounds a task's memory.
    """
    areas = members.groupBy("area").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"),
        F.ceil(F.count_if("stray") / BLOCK_SETS).cast("int").alias("stray_blocks"),
        F.min("part").alias("low"), F.max("part").alias("high")).where("stray_blocks > 0 and low < high").drop("low", "high")
    rows = written(members.join(areas, "area").join(sets, "id"), "neighbourhoods")
    mine = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    kept = ["area", "part", "shingles"]
    dealt = rows.select(*kept, F.lit(False).alias("stray"), mine("blocks").alias("block"),
                        every("stray_blocks").alias("stray_block")).unionByName(
        rows.where("stray").select(*kept, F.lit(True).alias("stray"), every("blocks").alias("block"),
                                   mine("stray_blocks").alias("stray_block")))
    return dealt.groupBy("area", "block", "stray_block").applyInPandas(_block_links(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    component_id is the least doc_id of the row's group, itself included, and
    kept says whether the row carries that doc_id.  Null, empty and blank texts
    have no shingles and are groups of their own.  Rows that share a doc_id
    count as one document.  A row without a doc_id is linked with nothing: its
    component_id is null and it is kept.  Other columns are ignored.
    """
    signed = written(signatures(docs, k), "signatures")
    known = signed.where("doc_id is not null and n_shingles > 0")
    sets = written(known.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")), "distinct-sets")

    buckets = sets.select("id", F.explode("bands").alias("bucket"))
    centres = buckets.groupBy("bucket").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    pairs = written(buckets.withColumnRenamed("id", "a").join(centres.select("bucket", "b"), "bucket")
                    .where("a != b").groupBy("a", "b").agg(F.collect_list("bucket").alias("buckets")), "candidate-pairs")

    wanted = pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select(F.col("b").alias("doc_id"))).distinct()
    found = among(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), written(wanted, "candidates"))
    full = written(shingle_table(found, k), "full-sets")
    judged = written(compared(pairs, full), "compared-pairs")

    linked = components(judged.where(F.col("common") * 100 >= F.col("total") * percent))
    areas = components(judged.where(F.col("common") >= F.col("total") * NEIGHBOURS))
    members = neighbourhood_members(areas, linked).unionByName(bucket_members(judged, linked, percent))
    late = components(stray_links(members, full, percent))

    first = linked.select("id", F.col("component").alias("first"))
    last = late.select(F.col("id").alias("first"), F.col("component").alias("last"))
    copies = known.select("doc_id", "set_a", "set_b").join(sets.select("set_a", "set_b", "id"), ["set_a", "set_b"])
    grouped = copies.join(first, "id", "left").withColumn("first", F.coalesce("first", "id")).join(
        last, "first", "left").select("doc_id", F.coalesce("last", "first").alias("component"))
    # Rows of one doc_id may differ in text; their groups are then one.
    lead = grouped.groupBy("doc_id").agg(F.min("component").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles").join(lead, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicates_by_word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by sets of two-word shingles at a similarity of 0.8."""
    return near_duplicate_groups(documents(spark, folder), k=2)


def without_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one of least doc_id.

    Rows without a doc_id stay.  Of rows that repeat a doc_id one stays.
    """
    groups = written(near_duplicate_groups(docs, k, percent), "near-duplicate-groups")
    left = not_among(docs, written(groups.where("not kept").select("doc_id").distinct(), "dropped-ids"))
    repeated = written(groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1")
                       .select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return left
    return not_among(left, repeated).unionByName(among(left, repeated).dropDuplicates(["doc_id"]))
