"""Near-duplicate documents by one-permutation MinHash and confirmed star links.

1. Each text becomes its set of word shingles. One permutation divides the hash
   range into bins; a bin keeps its smallest value, and an empty bin borrows from
   a bin that a hash of its own number picks (optimal densification). Documents
   with equal sets form one class, which goes on as a single representative.
2. Bands of bins are buckets. Buckets with one member end here. In the others the
   member that meets most others is the centre, and only links to the centre are
   candidates: as many as members, never their pairs.
3. Candidates are confirmed on full shingle sets. Where confirmed links leave a bucket
   divided, each round draws one more centre from the groups that had none there, which
   meets the members of all other groups: again no more candidates than members. In
   small buckets all such members are centres at once. Rounds end when one finds no link.
   An exhaustive search instead makes all members centres that are not in the first
   centre's group, at a cost that grows with the square of a bucket's unlike documents.
4. In large buckets that are still divided, two members of different groups may be similar
   though neither was a centre. Similar sets share one of their rarest shingles, so only
   members that do are compared. This finds every link that the centres left out.
5. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.components import connected_components
from retailstar.llm.hashing import mix, overlap, shingle_sets
from retailstar.llm.staging import staged

#: Members that are compared with one copy of a centre's shingles.
SPREAD = 256
#: Buckets up to this size are searched in full.
SMALL_BUCKET = 32
#: About as many documents tell which shingles are common; the order of shingles decides the cost, never the result.
ORDER_SAMPLE = 1024
#: Shingles that are ranked by how common they are; all others count as rare.
MOST_COMMON = 1 << 16
#: Centres that an exhaustive search adds to a divided bucket at first; each later round has this many times more.
FURTHER_CENTRES = 64


@dataclass(frozen=True)
class Rule:
    """When documents are near duplicates, and how the search is banded.

    `similarity` is the least Jaccard similarity of two shingle sets, exactly.
    With 25 bands of 5 bins, a pair at 0.8 shares no bucket once in 20,000 times;
    for pairs at 0.85, 21 bands of 6 bins are as good and cost less. `exhaustive` compares every pair that shares a bucket.
    """

    similarity: Fraction = Fraction(4, 5)
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5
    exhaustive: bool = False


@lru_cache(maxsize=256)
def _donors(bins: int, attempt: int) -> np.ndarray:
    """For every bin, the next 16 bins from which it borrows while it is empty."""
    tries = np.arange(16 * attempt, 16 * attempt + 16, dtype=np.uint64)
    own = np.arange(bins, dtype=np.uint64)[:, None]
    return (mix((own << np.uint64(32)) + tries) % np.uint64(bins)).astype(np.int64)


def band_keys(owners: np.ndarray, shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One row of 64-bit bucket keys, one per band, for each owner of sorted shingle hashes.

    Owners are numbered from 0, and each has a shingle.
    """
    bins = bands * rows
    width = np.uint64((1 << 64) // bins)
    at = np.minimum(shingles // width, np.uint64(bins - 1)).astype(np.int64)
    least = np.ones(len(at), dtype=bool)
    least[1:] = (at[1:] != at[:-1]) | (owners[1:] != owners[:-1])
    owners, at, shingles = owners[least], at[least], shingles[least]
    values = np.zeros((owners[-1] + 1, bins), dtype=np.uint64)
    filled = np.zeros(values.shape, dtype=bool)
    values[owners, at], filled[owners, at] = shingles - at.astype(np.uint64) * width, True
    (row, column), attempt = np.nonzero(~filled), 0
    while len(row):
        picked = _donors(bins, attempt)[column]
        full = filled[row[:, None], picked]
        found = full.any(axis=1)
        donor = picked[found, full[found].argmax(axis=1)]
        values[row[found], column[found]] = values[row[found], donor]
        row, column, attempt = row[~found], column[~found], attempt + 1
    grouped = values.reshape(-1, bands, rows)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for i in range(rows):
        keys = mix(keys + grouped[:, :, i])
    return keys.view(np.int64)


def _portions(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about 256 KB or one longer text."""
    portion, size = [], 0
    for text in texts:
        raw = (text.as_py() or "").encode()
        if portion and (size + len(raw) > 1 << 18 or len(portion) == 1024):
            yield portion
            portion, size = [], 0
        portion.append(raw)
        size += len(raw)
    if portion:
        yield portion


def _sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The shingle set of each text."""
    for portion in _portions(texts):
        owners, found = shingle_sets(portion, shingle_words)
        yield from np.split(found, np.searchsorted(owners, np.arange(1, len(portion))))


def _sketches(rule: Rule):
    least = rule.similarity / (1 - rule.similarity) if rule.similarity < 1 else float("inf")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, keys = [], [], []
            for texts in _portions(batch["text"]):
                owners, found = shingle_sets(texts, rule.shingle_words)
                counts = np.bincount(owners, minlength=len(texts))
                sizes += counts.tolist()
                portion_names, portion_keys = [None] * len(texts), [None] * len(texts)
                if len(found):
                    own, first, dense = np.unique(owners, return_index=True, return_inverse=True)
                    place = (np.arange(len(found)) - first[dense]).astype(np.uint64)
                    one, two = np.bitwise_xor.reduceat(found, first), np.add.reduceat(mix(found + place), first)
                    bands = band_keys(dense, found, rule.bands, rule.rows)
                    for i, a, b, row in zip(own.tolist(), one.tolist(), two.tolist(), bands, strict=True):
                        portion_names[i] = f"{a:016x}{b:016x}"
                        # A set this small is similar enough only to its equals, which share its class.
                        portion_keys[i] = row if counts[i] >= least else None
                names += portion_names
                keys += portion_keys
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(names, pa.string()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "bands"])
    return sketch


def _confirm(rule: Rule):
    """Compare each centre with the members that follow it in a stream sorted by (centre, part, role)."""
    up, down = rule.similarity.numerator, rule.similarity.denominator

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, centres = None, []
        for batch in batches:
            links = []
            keys = zip(*(c.to_pylist() for c in batch.columns[:5]), strict=True)
            for (centre, part, role, doc_id, group), found in zip(keys, _sets(batch["text"], rule.shingle_words), strict=True):
                if at != (centre, part):
                    at, centres = (centre, part), []
                if role == 0:
                    centres.append((found.copy(), group))
                    continue
                for other, centre_group in centres:
                    both = overlap(found, other)
                    if both and down * both >= up * (len(found) + len(other) - both):
                        links.append((doc_id, centre, group, centre_group))
                        break
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in range(4)],
                                             ["a", "b", "a_group", "b_group"])
    return confirm


def _confirmed(pairs: DataFrame, texts: DataFrame, rule: Rule) -> DataFrame:
    """The links a, b among pairs(doc_id, group, centre, centre_group) that hold on full shingle sets, with both groups."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))
    sizes = pairs.groupBy("centre", "centre_group").agg(F.ceil(F.count("*") / SPREAD).alias("parts"))
    members = pairs.join(sizes.drop("centre_group"), "centre").select(
        "doc_id", "centre", (part % F.col("parts")).alias("part"), F.lit(1).alias("role"), "group")
    centres = sizes.select(F.col("centre").alias("doc_id"), "centre", F.explode(
        F.sequence(F.lit(0).cast("long"), F.least(F.col("parts"), F.lit(SPREAD)) - 1)).alias("part"), F.lit(0).alias("role"),
        F.col("centre_group").alias("group"))
    dealt = (members.union(centres).join(texts, "doc_id").select("centre", "part", "role", "doc_id", "group", "text")
             .repartition("centre", "part").sortWithinPartitions("centre", "part", "role"))
    return dealt.mapInArrow(_confirm(rule), "a long, b long, a_group long, b_group long")


def _next_centres(placed: DataFrame, draw: int) -> DataFrame:
    """The members of divided buckets; in each, one of a group without a centre so far is `picked`, in small ones all."""
    lot = F.struct(F.xxhash64("doc_id", "band", F.lit(draw)).alias("lot"), "doc_id")
    had = placed.groupBy("band", "key", "group").agg(F.max("tried").alias("had"), F.min(lot).alias("first"))
    following = had.where("not had").groupBy("band", "key").agg(F.min("first").alias("next"))
    return (placed.join(had.drop("first"), ["band", "key", "group"]).join(following, ["band", "key"]).withColumn("waits", ~F.col("had"))
            .withColumn("picked", F.col("waits") & ((F.col("size") <= SMALL_BUCKET) | (F.col("doc_id") == F.col("next.doc_id"))))
            .drop("had", "next"))


def _all_centres(placed: DataFrame, draw: int) -> DataFrame:
    """The members of divided buckets; all outside the main group are `picked` in turn, ever more at once."""
    main = placed.groupBy("band", "key").agg(F.max_by("group", "rank").alias("main"))
    placed = placed.join(main, ["band", "key"]).withColumn("waits", ~F.col("tried") & (F.col("group") != F.col("main")))
    waiting = placed.where("waits").groupBy("band", "key").agg(F.count("*").alias("waiting"))
    lot = F.pmod(F.xxhash64("doc_id", "band", F.lit(draw)), F.lit(1 << 30)) / (1 << 30)
    return placed.join(waiting, ["band", "key"]).withColumn(
        "picked", F.col("waits") & (lot * F.col("waiting") < float(FURTHER_CENTRES) ** draw))


def _common_shingles(texts: DataFrame, n_texts: int, rule: Rule) -> np.ndarray:
    """Shingles that several of a few texts share, the most common last."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _sets(batch["text"], rule.shingle_words):
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["shingle"])

    some = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, n_texts // ORDER_SAMPLE))) == 0).select("text")
    common = (some.mapInArrow(spell, "shingle long").groupBy("shingle").count().where("count > 2")
              .orderBy(F.desc("count"), "shingle").limit(MOST_COMMON).collect())
    return np.array([row.shingle for row in reversed(common)], dtype=np.int64).view(np.uint64)


def _rarest(rule: Rule, common: np.ndarray):
    """The rarest shingles of each text, as many as leave too few others for a similar set, and their place by rarity."""
    up, down = rule.similarity.numerator, rule.similarity.denominator
    order = np.argsort(common)
    known = common[order]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sizes, shingles = [], [], [np.empty(0, dtype=np.uint64)]
            for found in _sets(batch["text"], rule.shingle_words):
                rank = np.zeros(len(found), dtype=np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    rank = np.where(known[at] == found, order[at] + 1, 0)
                first = found[np.argsort(rank, kind="stable")][:len(found) + 1 + (-up * len(found) // down)]
                counts.append(len(first))
                sizes.append(len(found))
                shingles.append(first)
            whose = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(whose)) - np.repeat(np.cumsum([0, *counts[:-1]]), counts) if counts else whose
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(whose)), batch["group"].take(pa.array(whose)),
                 pa.array(np.repeat(np.array(sizes, dtype=np.int64), counts)), pa.array(place.astype(np.int64)),
                 pa.array(np.concatenate(shingles).view(np.int64))], ["doc_id", "group", "n", "place", "shingle"])
    return pick


def _left_out(buckets: DataFrame, groups: DataFrame, texts: DataFrame, rule: Rule) -> DataFrame | None:
    """Links between members of large buckets(doc_id, band, key) that are in different groups(node, component).

    Two sets are similar only if they share one of their rarest shingles in any one order,
    and if enough shingles follow it in both.
    """
    placed = (buckets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("group", F.coalesce("component", "doc_id")).drop("component"))
    divided = placed.groupBy("band", "key").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a <> b")
    open_ones = staged(placed.join(divided, ["band", "key"]).select("doc_id", "group").distinct(), "divided")
    n_open = open_ones.count()
    if not n_open:
        return None
    own = staged(texts.join(open_ones, "doc_id"), "divided-texts")
    rare = staged(own.select("doc_id", "group", "text").mapInArrow(
        _rarest(rule, _common_shingles(own, n_open, rule)), "doc_id long, group long, n long, place long, shingle long"), "rarest")
    up, down = rule.similarity.numerator, rule.similarity.denominator
    other = rare.select(F.col("shingle").alias("centre_shingle"), F.col("doc_id").alias("centre"), F.col("group").alias("centre_group"),
                        F.col("n").alias("centre_n"), F.col("place").alias("centre_place"))
    both = F.least(F.col("n") - F.col("place"), F.col("centre_n") - F.col("centre_place"))
    pairs = rare.join(other, (F.col("shingle") == F.col("centre_shingle")) & (F.col("doc_id") > F.col("centre"))
                      & (F.col("group") != F.col("centre_group")) & (both * (up + down) >= (F.col("n") + F.col("centre_n")) * up))
    pairs = staged(pairs.select("doc_id", "group", "centre", "centre_group").distinct(), "left-out")
    return _confirmed(pairs, own.select("doc_id", "text"), rule)


def near_duplicates(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Group `docs(doc_id, text, ...)` by near duplication.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    reach) and kept (doc_id = component_id), one row per input row. A text that
    is null or has no words has no shingles and no links. Rows that share a
    doc_id are one document with several texts. Rows without a doc_id link with
    nothing: their component is null, and they are kept. Other columns are ignored.
    """
    sketches = staged(docs.select("doc_id", "text").mapInArrow(
        _sketches(rule), "doc_id long, n_shingles long, set_id string, bands array<long>"), "sketches")
    linked = sketches.where("doc_id is not null and set_id is not null")
    classes = linked.groupBy("set_id").agg(F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n"),
                                           F.first("bands").alias("bands"))
    classes = staged(classes, "classes")

    members = classes.where("bands is not null").select(
        F.col("class_id").alias("doc_id"), "n", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = staged(members.join(shared, ["band", "key"]), "buckets")
    reach = buckets.groupBy("doc_id").agg(F.sum("size").alias("reach"))
    buckets = buckets.join(reach, "doc_id").withColumn(
        "rank", F.struct("reach", (-F.col("doc_id")).alias("first"), "n"))
    # The candidates grow with the corpus, so they are never broadcast, whatever their size today.
    texts = docs.select("doc_id", "text").join(reach.select("doc_id").hint("merge"), "doc_id", "left_semi")
    texts = staged(texts, "candidates")

    def similar(other: str) -> Column:
        """Whether the set sizes alone allow a link."""
        return (F.least("n", other) * rule.similarity.denominator
                >= F.greatest("n", other) * rule.similarity.numerator)

    centres = buckets.groupBy("band", "key").agg(F.max("rank").alias("best"))
    members = buckets.join(centres, ["band", "key"]).select(
        "doc_id", "n", "band", "key", "size", "rank", "best", (F.col("rank") == F.col("best")).alias("tried"))
    first = (members.where(similar("best.n") & ~F.col("tried"))
             .select("doc_id", F.col("doc_id").alias("group"), (-F.col("best.first")).alias("centre")).distinct())
    links = staged(_confirmed(first.withColumn("centre_group", F.col("centre")), texts, rule), "confirmed").select("a", "b")

    groups = staged(connected_components(links), "groups")
    members = (members.drop("best").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("group", F.coalesce("component", "doc_id")).drop("component"))
    draw, grown = 0, False
    while True:
        draw += 1
        placed = staged(_all_centres(members, draw) if rule.exhaustive else _next_centres(members, draw), "divided")
        n_placed, n_waiting = placed.agg(F.count("*"), F.count_if(F.expr("waits and not picked"))).first()
        if not n_placed:
            break
        chosen = placed.where("picked").select(
            "band", "key", F.col("doc_id").alias("centre"), F.col("n").alias("centre_n"), F.col("group").alias("centre_group"))
        pairs = (placed.where("not tried").join(chosen, ["band", "key"])
                 .where(similar("centre_n") & (F.col("group") != F.col("centre_group"))
                        & (~F.col("picked") | (F.col("doc_id") > F.col("centre"))))
                 .select("doc_id", "group", "centre", "centre_group").distinct())
        found = staged(_confirmed(pairs, texts, rule), "confirmed")
        any_found = not found.isEmpty()
        if any_found:
            links, grown = links.union(found.select("a", "b")), True
        if not n_waiting or not rule.exhaustive and not any_found:
            break
        # Groups take the name of one they are now linked with. Chains of links may leave one group with
        # several names, which costs comparisons but loses none; the components at the end are exact.
        renamed = (found.groupBy(F.greatest("a_group", "b_group").alias("group"))
                   .agg(F.min(F.least("a_group", "b_group")).alias("joined")))
        members = placed.join(renamed, "group", "left").select(
            "doc_id", "n", "band", "key", "size", "rank", (F.col("tried") | F.col("picked")).alias("tried"),
            F.coalesce("joined", "group").alias("group"))

    if not rule.exhaustive:
        if grown:
            groups, grown = staged(connected_components(links), "groups"), False
        found = _left_out(buckets.where(F.col("size") > SMALL_BUCKET).select("doc_id", "band", "key"), groups, texts, rule)
        found = None if found is None else staged(found.select("a", "b"), "confirmed")
        if found is not None and not found.isEmpty():
            links, grown = links.union(found), True

    # Texts that share a doc_id tie their classes together.
    owned = linked.select("doc_id", "set_id").join(classes.select("set_id", "class_id"), "set_id")
    several = owned.groupBy("doc_id").agg(F.min("class_id").alias("a"), F.max("class_id").alias("b")).where("a <> b")
    several = staged(several.select("a", "b").union(several.select(F.col("doc_id").alias("a"), "b")), "tied-classes")
    if grown or not several.isEmpty():
        groups = connected_components(links.union(several))
    by_set = (classes.select("set_id", "class_id")
              .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
              .select("set_id", F.coalesce("component", "class_id").alias("component_id")))
    return (sketches.drop("bands").join(by_set, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """`docs` with one document of each group of near duplicates, all its columns unchanged."""
    drops = near_duplicates(docs, rule).where("not kept").select(F.col("doc_id").alias("dropped")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return rows.join(drops.hint("merge"), F.col("row.doc_id") == F.col("dropped"), "left_anti").select("row.*")
