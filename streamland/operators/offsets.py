"""The offset ledger: current checkpoints, resume points and audits.

The ledger is append-only.  Each write covers every partition of an app's
topics with one ``seq``; a batch is written when it begins (no
``completion_time``) and again when it completes.  Identical repeated rows of
the ledger count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamland.functions.columns import day_key, millis_between
from streamland.operators.ranges import count_in_ranges
from streamland.operators.windows import with_previous
from streamland.sources.tables import LEDGER_COLUMNS

LEDGER_KEY = ["app_name", "topic_name", "partition"]
BATCH = ["app_name", "batch_key"]

# Where an app resumes, by the reason for the choice.
REASON_NEW = "new"
REASON_CHECKPOINT = "checkpoint"
REASON_AHEAD = "ahead"
REASON_EXPIRED = "expired"


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger with identical repeated rows removed."""
    return ledger.select(*LEDGER_COLUMNS).dropDuplicates()


def completed_rows(ledger: DataFrame) -> DataFrame:
    return clean_ledger(ledger).where(F.col("completion_time").isNotNull())


def checkpoint_latest(ledger: DataFrame) -> DataFrame:
    """The whole highest-seq ledger row of each (app, topic, partition).

    All columns come from that one row, so a newer begin row shows a null
    completion time even when an older row of the key was completed.  The
    aggregate is partial (map-side), so a hot key costs nothing extra.
    """
    row = F.struct(*[F.col(c) for c in LEDGER_COLUMNS])
    latest = clean_ledger(ledger).groupBy(*LEDGER_KEY).agg(F.max_by(row, F.col("seq")).alias("_r"))
    return latest.select(*[F.col("_r")[c].alias(c) for c in LEDGER_COLUMNS])


def app_partitions(routes: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every (app, topic, partition) an app reads, with the broker's bounds.

    A topic matches only by exact name, so a configured name with a stray
    blank matches nothing.
    """
    app_topics = routes.select("app_name", "offset_override",
                               F.explode(F.array_distinct("topics")).alias("topic"))
    live = bounds.select("topic", "partition", "earliest", "latest").dropDuplicates(["topic", "partition"])
    return app_topics.join(live, "topic")


def resume_offsets(ledger: DataFrame) -> DataFrame:
    """Per ledger key, where reading continues: end if the last batch completed, else its start."""
    latest = checkpoint_latest(ledger)
    return latest.select(F.col("app_name"), F.col("topic_name").alias("topic"), "partition",
                         F.when(F.col("completion_time").isNull(), F.col("start_offset"))
                         .otherwise(F.col("end_offset")).alias("resume_offset"))


def startup_offsets(ledger: DataFrame, bounds: DataFrame, routes: DataFrame) -> DataFrame:
    """For each live partition of each app, the offset to start from and why.

    * no ledger row                 -> earliest, 'new'
    * resume above latest           -> latest if the override is 'LATEST', else earliest, 'ahead'
    * resume below earliest         -> earliest, 'expired' (retention removed data)
    * otherwise                     -> resume, 'checkpoint'
    """
    parts = app_partitions(routes, bounds)
    joined = parts.join(resume_offsets(ledger), ["app_name", "topic", "partition"], "left")
    resume, lo, hi = F.col("resume_offset"), F.col("earliest"), F.col("latest")
    ahead_start = F.when(F.col("offset_override") == "LATEST", hi).otherwise(lo)
    start = (F.when(resume.isNull(), lo).when(resume > hi, ahead_start)
             .when(resume < lo, lo).otherwise(resume))
    reason = (F.when(resume.isNull(), F.lit(REASON_NEW)).when(resume > hi, F.lit(REASON_AHEAD))
              .when(resume < lo, F.lit(REASON_EXPIRED)).otherwise(F.lit(REASON_CHECKPOINT)))
    return joined.select("app_name", "topic", "partition", "earliest", "latest", "resume_offset",
                         start.alias("start_offset"), reason.alias("reason"))


def expired_resume_report(startup: DataFrame) -> DataFrame:
    """Partitions that cannot resume where they stopped, and how many offsets are skipped."""
    skipped = (F.when(F.col("reason") == REASON_EXPIRED, F.col("earliest") - F.col("resume_offset"))
               .otherwise(F.col("resume_offset") - F.col("latest")))
    return (startup.where(F.col("reason").isin(REASON_EXPIRED, REASON_AHEAD))
            .select("app_name", "topic", "partition", "resume_offset", "start_offset", "reason",
                    skipped.alias("skipped_offsets")))


def consumer_lag(ledger: DataFrame, bounds: DataFrame, routes: DataFrame, log: DataFrame) -> DataFrame:
    """How far each app's committed position trails the broker in each partition it reads."""
    row = F.struct("seq", "end_offset")
    committed = (completed_rows(ledger).groupBy(*LEDGER_KEY).agg(F.max_by(row, F.col("seq")).alias("_r"))
                 .select("app_name", F.col("topic_name").alias("topic"), "partition",
                         F.col("_r.end_offset").alias("committed")))
    parts = app_partitions(routes, bounds).join(committed, ["app_name", "topic", "partition"], "left")
    lag = (parts.withColumn("lag_offsets", F.col("latest") - F.coalesce("committed", "earliest"))
           .withColumn("_from", F.coalesce("committed", "earliest")))
    offsets = log.select("topic", "partition", "offset").distinct()
    counted = count_in_ranges(offsets, lag, ["topic", "partition"], ["app_name", "topic", "partition"],
                              "_from", "latest", "messages_behind")
    return counted.select("app_name", "topic", "partition", "committed", "latest", "lag_offsets",
                          "messages_behind")


def ledger_continuity(ledger: DataFrame) -> DataFrame:
    """Gaps and overlaps between consecutive completed ranges of a partition."""
    done = completed_rows(ledger).select(*LEDGER_KEY, "seq", "start_offset", "end_offset")
    paired = with_previous(done, LEDGER_KEY, "seq", ["end_offset"])
    diff = F.col("start_offset") - F.col("prev_end_offset")
    return (paired.where(diff != 0)
            .select(*LEDGER_KEY, "seq", "start_offset", "end_offset", "prev_end_offset",
                    F.when(diff > 0, F.lit("gap")).otherwise(F.lit("overlap")).alias("kind"),
                    F.abs(diff).alias("size")))


def unfinished_batches(ledger: DataFrame) -> DataFrame:
    """Batches begun but never recorded as completed."""
    rows = clean_ledger(ledger)
    per_part = (rows.groupBy(*BATCH, "topic_name", "partition")
                .agg(F.min("seq").alias("_seq"), F.min("checkpoint_time").alias("_time"),
                     F.count("completion_time").alias("_done"),
                     F.min_by(F.col("end_offset") - F.col("start_offset"), F.col("seq")).alias("_span")))
    return (per_part.groupBy(*BATCH)
            .agg(F.min("_seq").alias("begin_seq"), F.min("_time").alias("begin_time"),
                 F.count(F.lit(1)).alias("partitions"), F.sum("_span").alias("offsets"),
                 F.sum("_done").alias("_done"))
            .where(F.col("_done") == 0).drop("_done"))


def replayed_ranges(ledger: DataFrame) -> DataFrame:
    """Non-empty ranges begun under two or more batch keys (read again after a restart)."""
    rng = [*LEDGER_KEY, "start_offset", "end_offset"]
    return (clean_ledger(ledger).where(F.col("start_offset") < F.col("end_offset"))
            .groupBy(*rng)
            .agg(F.countDistinct("batch_key").alias("batch_keys"),
                 F.bool_or(F.col("completion_time").isNotNull()).alias("completed"))
            .where(F.col("batch_keys") >= 2))


def ledger_vs_log_counts(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Offset span against messages actually in the log, per completed range."""
    rng = [*LEDGER_KEY, "start_offset", "end_offset"]
    ranges = (completed_rows(ledger).select(*rng).distinct()
              .withColumn("topic", F.col("topic_name")))
    offsets = log.select("topic", "partition", "offset").distinct()
    counted = count_in_ranges(offsets, ranges, ["topic", "partition"], [*rng, "topic"])
    span = F.col("end_offset") - F.col("start_offset")
    return counted.select(*rng, span.alias("span"), "messages", (span - F.col("messages")).alias("missing"))


def ledger_commit_latency(ledger: DataFrame) -> DataFrame:
    """Time from a batch's begin record to its completion record."""
    rows = clean_ledger(ledger)
    begun = F.col("completion_time").isNull()
    per = (rows.groupBy(*BATCH)
           .agg(F.min(F.when(begun, F.col("checkpoint_time"))).alias("begin_time"),
                F.max("completion_time").alias("completed_at"),
                F.count_distinct("topic_name", "partition").alias("partitions")))
    return (per.where(F.col("begin_time").isNotNull() & F.col("completed_at").isNotNull())
            .select(*BATCH, "begin_time", "completed_at",
                    millis_between("completed_at", "begin_time").alias("latency_ms"), "partitions"))


def idle_partition_share(ledger: DataFrame) -> DataFrame:
    """Share of completed batches in which a partition had nothing to read."""
    return (completed_rows(ledger).groupBy(*LEDGER_KEY)
            .agg(F.count(F.lit(1)).alias("batches"),
                 F.count_if(F.col("start_offset") == F.col("end_offset")).alias("idle"))
            .withColumn("share", (F.col("idle") / F.col("batches")).cast("double")))


def ledger_daily_volume(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Per app, topic and UTC day of completion: completed batches, ranges, offsets and real messages.

    Every completed ledger row counts once; its messages are the distinct log
    offsets inside its range, found by the block-decomposed range join.
    """
    rows = completed_rows(ledger).withColumn("topic", F.col("topic_name"))
    ident = [*LEDGER_KEY, "seq", "topic"]
    offsets = log.select("topic", "partition", "offset").distinct()
    counted = count_in_ranges(offsets, rows, ["topic", "partition"], ident)
    return (counted.groupBy("app_name", "topic_name", day_key("completion_time").alias("day"))
            .agg(F.countDistinct("batch_key").alias("batches"), F.count(F.lit(1)).alias("ranges"),
                 F.sum(F.col("end_offset") - F.col("start_offset")).alias("offsets"),
                 F.sum("messages").alias("messages")))


def ledger_rows(batch_ranges: DataFrame, app_name: str, batch_key: str, seq: int,
                checkpoint_time, completed: bool) -> DataFrame:
    """Ledger rows for one batch write: one per partition range of the batch.

    ``batch_ranges`` has topic, partition, start_offset and end_offset.
    """
    stamp = F.lit(checkpoint_time).cast("timestamp")
    return batch_ranges.select(
        F.lit(app_name).alias("app_name"), F.col("topic").alias("topic_name"),
        F.col("partition").cast("int").alias("partition"), stamp.alias("checkpoint_time"),
        F.col("start_offset").cast("long"), F.col("end_offset").cast("long"),
        (stamp if completed else F.lit(None).cast("timestamp")).alias("completion_time"),
        F.lit(seq).cast("long").alias("seq"), F.lit(batch_key).alias("batch_key"))



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views by name), used by
# the tests to check the jobs above on the same data.

CHECKPOINT_LATEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM offset_ledger)
SELECT app_name, topic_name, "partition", checkpoint_time, start_offset, end_offset, completion_time, seq, batch_key
FROM (SELECT *, row_number() OVER (PARTITION BY app_name, topic_name, "partition" ORDER BY seq DESC) AS rn FROM d)
WHERE rn = 1
"""

_APP_PARTITIONS_SQL = """
app_topics AS (SELECT DISTINCT app_name, offset_override, topic
       FROM (SELECT app_name, offset_override, unnest(topics) AS topic FROM app_routes)),
b AS (SELECT DISTINCT topic, "partition", earliest, latest FROM partition_bounds)
"""

STARTUP_OFFSETS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM offset_ledger),
last AS (SELECT app_name, topic_name, "partition",
                CASE WHEN completion_time IS NULL THEN start_offset ELSE end_offset END AS resume
         FROM (SELECT *, row_number() OVER (PARTITION BY app_name, topic_name, "partition" ORDER BY seq DESC) AS rn
               FROM d) WHERE rn = 1),
{_APP_PARTITIONS_SQL},
j AS (SELECT t.app_name, t.offset_override, b.topic, b."partition", b.earliest, b.latest, last.resume
      FROM app_topics t JOIN b ON t.topic = b.topic
      LEFT JOIN last ON last.app_name = t.app_name AND last.topic_name = b.topic AND last."partition" = b."partition")
SELECT app_name, topic, "partition", earliest, latest, resume AS resume_offset,
       CASE WHEN resume IS NULL THEN earliest
            WHEN resume > latest THEN (CASE WHEN offset_override = 'LATEST' THEN latest ELSE earliest END)
            WHEN resume < earliest THEN earliest ELSE resume END AS start_offset,
       CASE WHEN resume IS NULL THEN 'new' WHEN resume > latest THEN 'ahead'
            WHEN resume < earliest THEN 'expired' ELSE 'checkpoint' END AS reason
FROM j
"""

EXPIRED_RESUME_REPORT_SQL = f"""
SELECT app_name, topic, "partition", resume_offset, start_offset, reason,
       CASE WHEN reason = 'expired' THEN earliest - resume_offset ELSE resume_offset - latest END AS skipped_offsets
FROM ({STARTUP_OFFSETS_SQL}) s WHERE reason IN ('expired', 'ahead')
"""

CONSUMER_LAG_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM offset_ledger WHERE completion_time IS NOT NULL),
c AS (SELECT app_name, topic_name, "partition", arg_max(end_offset, seq) AS committed FROM d GROUP BY 1, 2, 3),
{_APP_PARTITIONS_SQL},
j AS (SELECT t.app_name, b.topic, b."partition", c.committed, b.latest, b.earliest
      FROM app_topics t JOIN b ON t.topic = b.topic
      LEFT JOIN c ON c.app_name = t.app_name AND c.topic_name = b.topic AND c."partition" = b."partition"),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM message_log)
SELECT j.app_name, j.topic, j."partition", j.committed, j.latest,
       j.latest - coalesce(j.committed, j.earliest) AS lag_offsets,
       (SELECT count(*) FROM o WHERE o.topic = j.topic AND o."partition" = j."partition"
          AND o."offset" >= coalesce(j.committed, j.earliest) AND o."offset" < j.latest) AS messages_behind
FROM j
"""

LEDGER_CONTINUITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM offset_ledger WHERE completion_time IS NOT NULL),
n AS (SELECT app_name, topic_name, "partition", seq, start_offset, end_offset,
             lag(end_offset) OVER (PARTITION BY app_name, topic_name, "partition" ORDER BY seq) AS prev_end_offset
      FROM d)
SELECT app_name, topic_name, "partition", seq, start_offset, end_offset, prev_end_offset,
       CASE WHEN start_offset > prev_end_offset THEN 'gap' ELSE 'overlap' END AS kind,
       abs(start_offset - prev_end_offset) AS size
FROM n WHERE prev_end_offset IS NOT NULL AND start_offset <> prev_end_offset
"""

UNFINISHED_BATCHES_SQL = """
WITH d AS (SELECT DISTINCT * FROM offset_ledger),
b AS (SELECT app_name, batch_key FROM d GROUP BY 1, 2 HAVING count(completion_time) = 0),
rows AS (SELECT d.* FROM d JOIN b ON b.app_name = d.app_name AND b.batch_key = d.batch_key),
p AS (SELECT app_name, batch_key, topic_name, "partition", arg_min(end_offset - start_offset, seq) AS span
      FROM rows GROUP BY 1, 2, 3, 4),
agg AS (SELECT app_name, batch_key, min(seq) AS begin_seq, min(checkpoint_time) AS begin_time FROM rows GROUP BY 1, 2),
ps AS (SELECT app_name, batch_key, count(*) AS partitions, sum(span)::BIGINT AS offsets FROM p GROUP BY 1, 2)
SELECT agg.app_name, agg.batch_key, begin_seq, begin_time, partitions, offsets
FROM agg JOIN ps ON ps.app_name = agg.app_name AND ps.batch_key = agg.batch_key
"""

REPLAYED_RANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM offset_ledger WHERE start_offset < end_offset)
SELECT app_name, topic_name, "partition", start_offset, end_offset, count(DISTINCT batch_key) AS batch_keys,
       bool_or(completion_time IS NOT NULL) AS completed
FROM d GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT batch_key) >= 2
"""

LEDGER_VS_LOG_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT app_name, topic_name, "partition", start_offset, end_offset
           FROM offset_ledger WHERE completion_time IS NOT NULL),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM message_log),
c AS (SELECT r.*, (SELECT count(*) FROM o WHERE o.topic = r.topic_name AND o."partition" = r."partition"
                     AND o."offset" >= r.start_offset AND o."offset" < r.end_offset) AS messages FROM r)
SELECT app_name, topic_name, "partition", start_offset, end_offset, end_offset - start_offset AS span,
       messages, end_offset - start_offset - messages AS missing
FROM c
"""

LEDGER_COMMIT_LATENCY_SQL = """
WITH d AS (SELECT DISTINCT * FROM offset_ledger),
g AS (SELECT app_name, batch_key,
             min(checkpoint_time) FILTER (WHERE completion_time IS NULL) AS begin_time,
             max(completion_time) AS completed_at,
             count(DISTINCT (topic_name, "partition")) AS partitions
      FROM d GROUP BY 1, 2)
SELECT app_name, batch_key, begin_time, completed_at,
       epoch_us(completed_at) // 1000 - epoch_us(begin_time) // 1000 AS latency_ms, partitions
FROM g WHERE begin_time IS NOT NULL AND completed_at IS NOT NULL
"""

IDLE_PARTITION_SHARE_SQL = """
WITH d AS (SELECT DISTINCT * FROM offset_ledger WHERE completion_time IS NOT NULL)
SELECT app_name, topic_name, "partition", count(*) AS batches,
       count(*) FILTER (WHERE start_offset = end_offset) AS idle,
       (count(*) FILTER (WHERE start_offset = end_offset))::DOUBLE / count(*) AS share
FROM d GROUP BY 1, 2, 3
"""

LEDGER_DAILY_VOLUME_SQL = """
WITH d AS (SELECT DISTINCT * FROM offset_ledger WHERE completion_time IS NOT NULL),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM message_log),
r AS (SELECT d.*, (SELECT count(*) FROM o WHERE o.topic = d.topic_name AND o."partition" = d."partition"
                     AND o."offset" >= d.start_offset AND o."offset" < d.end_offset) AS messages FROM d)
SELECT app_name, topic_name, strftime(completion_time AT TIME ZONE 'UTC', '%Y%m%d') AS day,
       count(DISTINCT batch_key) AS batches, count(*) AS ranges,
       sum(end_offset - start_offset)::BIGINT AS offsets, sum(messages)::BIGINT AS messages
FROM r GROUP BY 1, 2, 3
"""
