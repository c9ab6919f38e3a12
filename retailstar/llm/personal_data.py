"""Removal of personal data and of the terms that give it away.

Patterns find the personal data itself: addresses, phone and card numbers. A term
in the same document can reveal it even when it is masked. How strongly is measured
over the whole corpus: the pointwise mutual information between the term and the
protected value, as a share of the information that the value itself carries. Terms
above a threshold are generalised, and those that give the value away completely are
removed, wherever they stand.

All of it is column expressions, joins and sums; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.staging import staged

KINDS = ("email", "ip", "card", "phone")
TERM, TERM_REMOVED = "term", "removed"

# Possessive quantifiers, and starts tried only where a run of characters begins or the last
# match ended, keep matching linear on very long texts without changing what matches.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
_IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPAN = "kind string, start long, end long, value string"
_SPANS = "array<struct<kind: string, start: bigint, end: bigint, value: string>>"

#: Characters on each side of a protected value that tell copies of a passage from different ones.
CONTEXT = 48
#: Words of three letters, and of two if they begin with a capital or their script has none, as short names do.
_WORD = r"(?<!\p{L})(?:\p{L}{3,}+|\p{Lu}\p{L}|\p{Lo}{2})(?!\p{L})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)))
    return F.aggregate(doubled, F.lit(0).cast("long"), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _valid_span(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def located(text: Column, pattern: str | Column, kind: str) -> Column:
    """All leftmost matches of a pattern with their positions, in code points."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
    steps = F.zip_with(gaps, values, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("found"))
    return F.aggregate(steps, nothing, add, lambda state: state["found"])


def protected_spans(text: Column) -> Column:
    """Spans of personal data in a text, by kind and then by position."""
    none = F.array().cast(_SPANS)
    found = []
    for kind in KINDS:
        possible = text.contains(_NEEDS[kind]) if _NEEDS[kind] else text.rlike("[0-9]")
        spans = F.filter(located(text, _PATTERNS[kind], kind), _valid_span(kind))
        found.append(F.when(possible, spans).otherwise(none))
    return F.concat(*found)


def _terms(text: Column) -> Column:
    """The different words of a text that can be terms, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.lower))


def find_personal_data(docs: DataFrame, threshold: float = 0.85, least_contexts: int = 3) -> DataFrame:
    """Personal data and the terms that reveal it in every whole text of `docs(doc_id, text, ...)`.

    A term reveals a protected value at `threshold` or more if documents with the term
    have the value that often, and the value stands in at least `least_contexts`
    different passages there; copies of a passage count once. Such a term is reported
    wherever it stands, also in texts without the value. Returns one row per input row: doc_id, text_id
    (a digest of the text), spans (personal data by kind and position) and terms
    (spans of kind `term`, or `removed` for complete disclosure). Null texts count
    as empty. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    around = F.transform("spans", lambda s: F.struct(
        F.concat_ws(":", s["kind"], F.lower(s["value"])).alias("entity"),
        F.xxhash64(F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT)).cast("int")),
                   F.substring(text, s["end"] + 1, F.lit(CONTEXT))).alias("context")))
    found = staged(docs.select("doc_id", F.md5(text).alias("text_id"), protected_spans(text).alias("spans"), "text")
                   .withColumn("around", around).drop("text"), "personal-data")

    total = found.count()
    # Copies of a text say the same: count them once per text, then as many documents as there are copies.
    copies = found.where("size(spans) > 0").groupBy("text_id").agg(F.count("*").alias("copies"))
    mentions = (found.select("text_id", F.explode("around").alias("m")).groupBy("text_id", "m.entity")
                .agg(F.min("m.context").alias("context")).join(copies, "text_id"))
    # A value in fewer passages than a term must share with it has no terms.
    entities = (mentions.groupBy("entity").agg(F.sum("copies").alias("with_entity"), F.countDistinct("context").alias("contexts"))
                .where(F.col("contexts") >= least_contexts).select("entity", "with_entity"))
    mentions = staged(mentions.join(entities.select("entity"), "entity"), "mentions")
    texts = docs.select(F.md5(text).alias("text_id"), text.alias("text"))
    words = (texts.join(mentions.select("text_id").distinct(), "text_id", "left_semi").dropDuplicates(["text_id"])
             .select("text_id", F.explode(_terms(F.col("text"))).alias("term")))
    pairs = (mentions.join(words, "text_id").groupBy("entity", "term", "context").agg(F.sum("copies").alias("copies"))
             .groupBy("entity", "term").agg(F.sum("copies").alias("together"), F.count("*").alias("contexts"))
             .where(F.col("contexts") >= least_contexts))

    with_term = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    # Mutual information over the value's own: 1 where the term never occurs without the value.
    share = 1 + F.log(F.col("together") / F.col("with_term")) / F.log((F.lit(total) + 1) / F.col("with_entity"))
    revealing = staged(pairs.join(with_term, "term").join(entities, "entity").withColumn("disclosure", share)
                       .where(F.col("disclosure") >= threshold).groupBy("term").agg(F.max("disclosure").alias("disclosure")), "revealing")

    hits = (texts.select("text_id", F.explode(_terms(F.col("text"))).alias("term")).join(revealing, "term")
            .groupBy("text_id").agg(F.collect_set(F.struct("term", "disclosure")).alias("known")))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("known.term", "|"), F.lit(r")(?!\p{L})"))
    disclosure = F.map_from_entries("known")
    terms = (texts.join(hits, "text_id").dropDuplicates(["text_id"])
             .select("text_id", F.transform(located(F.col("text"), pattern, TERM), lambda t: t.withField(
                 "kind", F.when(disclosure[F.lower(t["value"])] >= 1, TERM_REMOVED).otherwise(TERM))
                 .withField("value", F.lower(t["value"]))).alias("terms")))
    outside = F.filter("terms", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return (found.select("doc_id", "text_id", "spans").join(terms, "text_id", "left")
            .withColumn("terms", F.coalesce(outside, F.array().cast(_SPANS))))


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced; overlapping spans become one."""
    def add(state: Column, s: Column) -> Column:
        label = F.when(s["kind"] == TERM_REMOVED, "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        between = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        fresh = s["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], between, label)).otherwise(state["out"]).alias("out"))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.aggregate(by_start, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), add,
                       lambda state: F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text))))


def without_personal_data(docs: DataFrame, threshold: float = 0.85, least_contexts: int = 3) -> DataFrame:
    """`docs` with personal data masked in `text` and revealing terms generalised or removed.

    Rows and other columns stay as they are, and so do texts without personal data or such terms.
    """
    found = find_personal_data(docs, threshold, least_contexts).where("size(spans) + size(terms) > 0")
    found = found.groupBy("text_id").agg(F.first(F.concat("spans", "terms")).alias("spans"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.md5(F.coalesce("text", F.lit(""))).alias("text_id"))
    masked = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(_masked(F.col("row.text"), F.col("spans")))
    return rows.join(found.hint("merge"), "text_id", "left").select(F.col("row").withField("text", masked).alias("row")).select("row.*")
