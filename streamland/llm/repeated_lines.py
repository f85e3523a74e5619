"""Remove runs of lines and long passages that stood earlier in the same or another document.

A line ends at a line break or after a full stop and a blank, so passages are
also found inside long paragraphs.  A run counts by its length in characters,
whether it is one long line or many short ones.  For each line the shortest
long enough runs that begin and that end with it are hashed.  Where a run of
any length is repeated, so are all the shortest runs inside it, and together
they cover it; so only their hashes are compared.

Passages of 50 words are found wherever they begin and end.  Of the words that a
passage may begin with, the one with the smallest hash is its anchor, which is
the same in every copy.  Only passages whose anchor is repeated, with the words
after it, are hashed and compared.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.working import WorkingTables, boxed, unboxed
from streamland.sources.tables import read_table

LINE_END = r"(?:\. |\n)(?:\s*\n)?"  # with the blank lines that follow
LINE = rf"(?s).*?(?:{LINE_END}|\z)"
MARK = "\x01"  # put at line ends to cut there, which is faster than LINE; not in texts that hold it
SPACE = " \t\n\x0b\f\r"
RUN_CHARS = 60  # of a repeated run, without white space around its lines
ALONE = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}"
WORD = rf"[!-~]++[^\s{ALONE}]*+|[^\s{ALONE}]++|[{ALONE}]"  # ASCII first, for speed; scripts that put no blanks between words count by character
PASSAGE = 50  # words
SLICES = 4  # of all hashes, compared one after another
SPREAD = 32  # words at a passage's start of which one is the anchor; a power of two


def lines_of(text: Column) -> Column:
    """The text cut after each line's end; put together again they are the text."""
    return F.when(text.contains(MARK), F.regexp_extract_all(text, F.lit(LINE), F.lit(0))).otherwise(
        F.split(F.regexp_replace(text, LINE_END, "$0" + MARK), MARK, -1))


def shortest_run(at: Column, step: int) -> Column:
    """The run of ``RUN_CHARS`` from the filled line at a place on, forwards or backwards; its hash is null if too short."""
    # Filled lines have a character at least, so the run has no more lines than characters.
    last = F.least(at + RUN_CHARS - 1, F.size("filled") - 1) if step > 0 else F.greatest(at - RUN_CHARS + 1, F.lit(0))
    begin = F.struct(F.lit(0).alias("chars"), F.lit(step).cast("long").alias("run"), F.lit(0).alias("end"))

    def add(so_far: Column, place: Column) -> Column:
        line = F.col("filled")[place]
        return F.when(so_far["chars"] >= RUN_CHARS, so_far).otherwise(F.struct(
            (so_far["chars"] + line["chars"]).alias("chars"), F.xxhash64(so_far["run"], line["hash"]).alias("run"),
            line["line"].alias("end")))

    def ends(done: Column) -> Column:
        here = F.col("filled")[at]["line"]
        return F.struct(F.when(done["chars"] >= RUN_CHARS, done["run"]).alias("run"),
                        F.least(here, done["end"]).alias("start"), F.greatest(here, done["end"]).alias("end"))

    return F.aggregate(F.sequence(at, last, F.lit(step)), begin, add, ends)


def shortest_runs(documents: DataFrame) -> DataFrame:
    """``key, run, start, end``: the hash and the first and last line of every shortest run."""
    # Columns built step by step are computed once; inside a lambda they would be computed for each element.
    lines = documents.select("key", F.transform(lines_of(F.col("text")), lambda line: F.trim(line, F.lit(SPACE))).alias("lines"))
    filled = F.filter(F.transform("lines", lambda line, i: F.struct(
        F.length(line).alias("chars"), F.xxhash64(line).alias("hash"), i.alias("line"))), lambda line: line["chars"] > 0)
    alone = F.transform(F.filter("filled", lambda line: line["chars"] >= RUN_CHARS), lambda line: F.struct(
        line["hash"].alias("run"), line["line"].alias("start"), line["line"].alias("end")))
    short = F.filter(F.transform("filled", lambda line, i: F.when(line["chars"] < RUN_CHARS, i)), F.isnotnull)
    runs = F.concat("alone", F.transform("short", lambda at: shortest_run(at, 1)),
                    F.transform("short", lambda at: shortest_run(at, -1)))
    return (lines.select("key", filled.alias("filled")).select("key", "filled", alone.alias("alone"), short.alias("short"))
            .select("key", F.explode(runs).alias("found")).select("key", "found.*").where("run IS NOT NULL"))


def with_words(documents: DataFrame) -> DataFrame:
    """``documents`` with the ``hashes`` of its words instead of ``text``."""
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    return documents.withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word))).drop("text")


def over_next(table: DataFrame, name: str, count: int, both: Callable[[Column, Column], Column]) -> DataFrame:
    """Put each element of an array together with those after it, ``count`` (a power of two) in all."""
    for width in (1 << step for step in range(count.bit_length() - 1)):
        table = table.withColumn(name, F.transform(name, lambda x, i: both(x, F.get(F.col(name), i + width))))
    return table


def anchors(documents: DataFrame) -> DataFrame:
    """``key, place, print``: the anchor of every passage, with the hash of as many words as surely follow in it."""
    # A hash's upper half above its place: of equal words the first is the smallest.
    placed = F.transform("hashes", lambda x, i: x.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(i.cast("long")))
    table = over_next(with_words(documents).withColumn("least", placed), "least", SPREAD, F.least)
    # A filter on the length would find all words a second time; short documents have no places.
    places = F.array_distinct(F.transform(F.slice("least", 1, F.greatest(F.size("least") - PASSAGE + 1, F.lit(0))),
                                          lambda x: x.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")))
    prints = F.transform("places", lambda place: F.struct(place.alias("place"), F.xxhash64(
        *[F.get(F.col("hashes"), place + i) for i in range(PASSAGE - SPREAD + 1)]).alias("print")))
    return (table.select("key", "hashes", places.alias("places")).select("key", F.explode(prints).alias("found"))
            .select("key", "found.*"))


def only_repeated(table: DataFrame, name: str, work: WorkingTables) -> DataFrame:
    """The rows whose value in a column is not the only one."""
    table = work.save(table)
    repeated = work.save(table.groupBy(name).count().where("count > 1").select(name))
    kept = work.save(table.join(repeated, name, "left_semi"))
    for done in (table, repeated):
        work.drop(done)
    work.release_shuffles()
    return kept


def passages(documents: DataFrame, work: WorkingTables) -> DataFrame:
    """``key, run, start, end``: the hash and the first and last word of every passage with a repeated anchor."""
    places = work.save(only_repeated(anchors(documents), "print", work).groupBy("key")
                       .agg(F.collect_list("place").alias("places")))
    half = 1 << PASSAGE.bit_length() - 1  # two of these cover a passage
    table = over_next(with_words(documents.join(places, "key")), "hashes", half, F.xxhash64)
    starts = F.array_distinct(F.flatten(F.transform("places", lambda place: F.sequence(
        F.greatest(place - SPREAD + 1, F.lit(0)), F.least(place, F.size("hashes") - PASSAGE)))))
    found = F.transform("starts", lambda start: F.struct(
        F.xxhash64(F.get(F.col("hashes"), start), F.get(F.col("hashes"), start + PASSAGE - half)).alias("run"),
        start.alias("start"), (start + PASSAGE - 1).alias("end")))
    return (table.select("key", "hashes", starts.alias("starts")).select("key", F.explode(found).alias("found"))
            .select("key", "found.*"))


def stood_earlier(runs: DataFrame, work: WorkingTables) -> DataFrame:
    """``key, start, end`` of all ``runs`` but the first of each hash.

    The hashes are taken in slices, one after another, so that only one
    slice's shuffle files take up disk at a time.
    """
    runs, later = work.save(runs), []
    for number in range(SLICES):
        some = runs.where(F.pmod("run", F.lit(SLICES)) == number)
        # Saved on their own, the first places leave the join free to split a frequent line over tasks.
        # Most runs stand alone, so the table holds only repeated ones.
        first = work.save(some.groupBy("run").agg(F.min(F.struct("key", "start")).alias("first"), F.count("*").alias("count"))
                          .where("count > 1").drop("count"))
        work.release_shuffles()
        later.append(work.save(some.join(first, "run").where(F.struct("key", "start") > F.col("first"))
                               .select("key", "start", "end")))
        work.drop(first)
        work.release_shuffles()
    work.drop(runs)
    return reduce(DataFrame.unionByName, later)


def stretches(starts: str, length: int) -> Column:
    """First and last places that runs of a length cover, from the sorted array of their starts."""
    beside = lambda i, step: F.get(F.col(starts), i + step)
    firsts = F.filter(starts, lambda x, i: F.coalesce(beside(i, -1) < x - 1, F.lit(True)))
    lasts = F.filter(starts, lambda x, i: F.coalesce(beside(i, 1) > x + 1, F.lit(True)))
    return F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first"), (b + length - 1).alias("last")))


def words_of(lines: str) -> Column:
    """Every word, with the white space around it, and the number of its line."""
    return F.flatten(F.transform(lines, lambda line, number: F.transform(
        F.regexp_extract_all(line, F.lit(rf"\s*+(?:{WORD})\s*+"), F.lit(0)),
        lambda word: F.struct(word.alias("word"), number.alias("line")))))


def drop_repeated_lines(documents: DataFrame, work: WorkingTables) -> DataFrame:
    """``documents(doc_id, text, ...)`` without repeated runs of lines and passages, and ``removed_lines``.

    A run of whole lines is at least 60 characters long, a passage that begins
    or ends within a line at least 50 words.  The first of equal ones stays, by
    ``doc_id`` and then by place; so every removed word is still found
    somewhere, and a full copy of an earlier document ends up empty or nearly
    so.  White space around lines and words does not count, and blank lines go
    with the line before them.  ``removed_lines`` counts the lines that lost a
    word.  Null texts stay null.  ``doc_id`` must not be null or repeated.
    """
    texts = documents.select(F.col("doc_id").alias("key"), "text")
    lines = stood_earlier(shortest_runs(texts), work).select(
        "key", F.explode(F.sequence("start", "end")).alias("line"), F.lit(None).cast("int").alias("passage"))
    words = stood_earlier(passages(texts, work), work).select(
        "key", F.lit(None).cast("int").alias("line"), F.col("start").alias("passage"))
    removed = (lines.unionByName(words).groupBy("key")
               .agg(F.sort_array(F.collect_set("line")).alias("gone_lines"),
                    F.sort_array(F.collect_set("passage")).alias("gone_passages"))
               .select("key", stretches("gone_lines", 1).alias("gone_lines"),
                       stretches("gone_passages", PASSAGE).alias("gone_passages")))
    within = lambda place, gone: F.exists(gone, lambda run: place.between(run["first"], run["last"]))
    marked = F.transform("words", lambda word, i: word.withField(
        "gone", within(word["line"], "gone_lines") | within(i, "gone_passages")))
    rows = (boxed(documents, key="doc_id").join(removed, "key", "left")
            .withColumn("lines", F.when(F.col("gone_lines").isNotNull(), lines_of(F.col("row")["text"])))
            .withColumn("words", words_of("lines")).withColumn("words", marked))
    # Only the first and the last line can be blank.
    blank = lambda line: F.when(F.trim(line, F.lit(SPACE)) == "", line).otherwise("")
    kept = F.transform(F.filter("words", lambda word: ~word["gone"]), lambda word: word["word"])
    text = F.when(F.col("lines").isNull(), F.col("row")["text"]).otherwise(F.concat(
        blank(F.get("lines", F.lit(0))), F.array_join(kept, ""), blank(F.element_at("lines", -1))))
    cut = F.array_distinct(F.transform(F.filter("words", lambda word: word["gone"]), lambda word: word["line"]))
    return unboxed(rows.withColumns({"text": text, "removed_lines": F.greatest(F.size(cut), F.lit(0))}),
                   "text", "removed_lines")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated lines and passages, and how many lines lost words."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents, WorkingTables(spark, "repeated-lines"))
