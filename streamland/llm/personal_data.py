"""Find personal data by fixed formats, then by the contexts that it appears in.

Entities with a recognisable format are the seeds.  The words before them are
lexical patterns.  Patterns and the identifiers seen after them form a graph
that is scored in rounds: a pattern is as trustworthy as the share of its
distinct identifiers that are known, and an identifier becomes known once a
trusted pattern introduces it.  So a number in no fixed format is found after
"badge no" if most of what follows "badge no" is personal data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.working import WorkingTables, boxed, unboxed
from streamland.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
FOUND_KIND = "id"  # of identifiers that only their context gives away
# Possessive quantifiers and the checks for where a run begins find the same
# matches as the plain forms, in time proportional to the text.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IDENTIFIER = r"(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]{4,}+"
CONTEXT_CHARS = (40, 1000)  # looked at before a place, then all, until two whole words are seen
SPAN = "struct<kind: string, start: int, end: int, value: string>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` have a valid check digit."""
    doubled = lambda digit: F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
    parts = F.transform(F.split(F.reverse(digits(value)), ""),
                        lambda x, i: F.when(i % 2 == 1, doubled(x.cast("int"))).otherwise(x.cast("int")))
    return F.aggregate(parts, F.lit(0), lambda total, x: total + x) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3)
                                 & (F.right(part, F.lit(3)).cast("int") <= 255)),
    "card": lambda value: F.length(digits(value)).between(16, 19) & passes_luhn(value),
    "phone": lambda value: F.length(digits(value)).between(8, 15),
}
HINTS = {"email": "@", "phone": "+"}  # texts without these have none


def spans_of(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern, leftmost first, with their places in code points (end exclusive)."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
                         .alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(so_far["spans"], span).alias("spans"))

    found = F.aggregate(parts, empty, add, lambda done: done["spans"])
    found = F.filter(found, lambda span: span["value"].isNotNull())
    present = text.contains(HINTS[kind]) if kind in HINTS else text.rlike("[0-9]")
    return F.when(present, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def formatted_spans(text: Column) -> Column:
    """Spans of the kinds with a fixed format, by kind and start."""
    valid = lambda kind: lambda span: VALID[kind](span["value"])
    return F.concat(*[F.filter(spans_of(text, kind, FORMATS[kind]), valid(kind)) for kind in KINDS])


def context_of(text: Column, start: Column) -> Column:
    """The two words, or the word and its marks, right before a place, however long they are."""
    def words_before(chars: Column) -> tuple[Column, Column]:
        before = F.substring(text, start - chars + 1, chars)
        words = F.regexp_extract(before, r"(?:\S++\s++)?\S*\s*$", 0)
        return words, F.length(words) < F.length(before)

    context = words_before(start)[0]
    for most in reversed(CONTEXT_CHARS):
        words, complete = words_before(F.least(start, F.lit(most)))
        context = F.when(complete | (start <= most), words).otherwise(context)
    return F.lower(context)


def scan(documents: DataFrame) -> DataFrame:
    """``key``, ``spans`` in fixed formats, and ``seen``: these and other identifiers with their contexts."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").alias("key"), text.alias("text")).withColumn(
        "spans", formatted_spans(F.col("text")))
    other = F.filter(spans_of(F.col("text"), FOUND_KIND, IDENTIFIER), lambda found: ~F.exists(
        "spans", lambda span: (span["start"] < found["end"]) & (found["start"] < span["end"])))
    return rows.withColumn("seen", F.concat("spans", other)).select("key", "spans", F.transform(
        "seen", lambda span: span.withField("context", context_of(F.col("text"), span["start"]))).alias("seen"))


def contextual_spans(scanned: DataFrame, work: WorkingTables, confidence: float = 0.9,
                     support: int = 5) -> DataFrame:
    """``key`` and ``span`` of identifiers that trusted patterns introduce.

    A pattern is trusted if at least ``support`` different known values follow
    it and make up ``confidence`` of all different values that do.  Rounds go on
    until one learns nothing.
    """
    seen = work.save(scanned.select("key", F.explode("seen").alias("span")).select("key", "span.*"))
    # What starts a document has no context to learn from, but may be known from elsewhere.
    graph = work.save(seen.where("trim(context) <> ''").groupBy("context", "value")
                      .agg(F.max(F.col("kind") != FOUND_KIND).alias("known")))
    while True:
        trusted = (graph.groupBy("context").agg(F.sum(F.col("known").cast("long")).alias("good"),
                                                F.count("*").alias("all"))
                   .where((F.col("good") >= support) & (F.col("good") >= confidence * F.col("all"))
                          & (F.col("good") < F.col("all"))).select("context"))
        learned = work.save(graph.where("NOT known").join(trusted, "context", "left_semi")
                            .select("value", F.lit(True).alias("learned")).distinct())
        if learned.isEmpty():
            break
        earlier, graph = graph, work.save(graph.join(learned, "value", "left").select(
            "context", "value", F.coalesce("learned", "known").alias("known")))
        work.drop(earlier)  # so that many rounds take no more disk than one
    found = graph.where("known").select("value").distinct()
    return (seen.where(F.col("kind") == FOUND_KIND).join(found, "value", "left_semi")
            .select("key", F.struct("kind", "start", "end", "value").alias("span")))


def find_personal_data(documents: DataFrame, work: WorkingTables) -> DataFrame:
    """``doc_id``, ``spans`` in fixed formats and ``found`` spans for every ``documents(doc_id, text, ...)`` row.

    Spans have a kind, start and end in code points and the value, in the order
    of kind and start.  A null text counts as empty.  ``doc_id`` must not be
    null or repeated; other columns are not returned.
    """
    scanned = work.save(scan(documents))
    found = contextual_spans(scanned, work).groupBy("key").agg(F.sort_array(F.collect_list("span")).alias("found"))
    none = F.array().cast(f"array<{SPAN}>")
    return scanned.join(found, "key", "left").select(F.col("key").alias("doc_id"), "spans",
                                                     F.coalesce("found", none).alias("found"))


def redact(documents: DataFrame, work: WorkingTables) -> DataFrame:
    """``documents`` with each stretch of personal data in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Where spans overlap, the first one's kind stands for all.  A null text stays null.
    """
    spans = (find_personal_data(documents, work).select(F.col("doc_id").alias("key"), F.sort_array(F.transform(
        F.concat("spans", "found"), lambda span: F.struct(span["start"], span["end"], span["kind"]))).alias("spans"))
        .where(F.size("spans") > 0))
    text = F.col("row")["text"]
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(so_far: Column, span: Column) -> Column:
        before = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        label = F.concat(before, F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= so_far["at"], F.array_append(so_far["parts"], label))
                        .otherwise(so_far["parts"]).alias("parts"))

    clean = F.aggregate("spans", begin, replace, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    rows = boxed(documents, key="doc_id").join(spans, "key", "left")
    return unboxed(rows.withColumn("text", F.when(F.col("spans").isNull(), text).otherwise(clean)), "text").select(
        *[f"`{name}`" for name in documents.columns])


def of_kind(kind: str):
    return lambda span: span["kind"] == kind


def spelled(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"), WorkingTables(spark, "personal-data"))
    counts = [F.size(F.filter("spans", of_kind(kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(spelled(F.col("spans")), 256).alias("base_sha256"),
                        spelled(F.concat("spans", "found")).alias("spans"))
