"""Stream jobs: answer logins, feed reads and profile reads, stage case
posts, register NGOs and judge deletes as their logs arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.parsing import parse_page
from casebook.operators import feed as feed_ops
from casebook.operators import lookups, writes
from casebook.operators.numbering import dense_number
from casebook.operators.rows import within_ranges
from casebook.operators.skew import split_hot_join
from casebook.schemas import (
    ACCEPTED,
    CASE_FIELDS,
    DELETED,
    FORBIDDEN,
    INCIDENTS,
    ISSUED_IDS,
    LOGIN_FIELDS,
    NOT_FOUND,
    ONG_FIELDS,
    PAGE_SIZE,
)
from casebook.session import materialize, new_output_dir, scratch
from casebook.sources.requests import parse_body
from casebook.sources.tables import Registry, is_complete, stream_files, table_or_empty
from casebook.streaming.batches import BATCH, BatchTable, batch_path, read_table, run_stream, written_once

DEFAULT_SALT = "casebook-stream"


def _paths(spark: SparkSession, out_dir: str | None, checkpoint: str | None, job: str) -> tuple[str, str]:
    out = (out_dir or new_output_dir(spark, job)).rstrip("/")
    return out, (checkpoint or f"{out}/_checkpoint")


def _source(spark: SparkSession, tables_dir: str, log: str, source: str | None, max_files: int | None) -> DataFrame:
    path = source or Registry(spark, tables_dir).path(log)
    return stream_files(spark, path, log, max_files)


# ---------------------------------------------------------------- logins


def stream_answer_logons(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer logins as they arrive against the static NGO table; returns
    the answers table ``request_id, status, name``."""
    out, ckpt = _paths(spark, out_dir, checkpoint, "stream-logons")
    ongs = Registry(spark, tables_dir).ongs()
    answers = BatchTable(spark, f"{out}/logon_answers", "request_id long, status string, name string")

    def process(batch: DataFrame, batch_id: int) -> None:
        logins = parse_body(batch, LOGIN_FIELDS, string_only=True).persist()
        answers.write(lookups.lookup_ong_names(logins, ongs), batch_id)
        logins.unpersist()

    run_stream(_source(spark, tables_dir, "logons", source, max_files_per_trigger), process, out, ckpt)
    return answers.rows()


# ---------------------------------------------------------------- profiles


def stream_profile_read_summary(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count, as profile reads arrive, how many cases each caller's list
    holds.  The per-owner counts are computed once at stream start."""
    out, ckpt = _paths(spark, out_dir, checkpoint, "stream-profiles")
    with scratch(spark):
        counts = materialize(lookups.owner_case_counts(Registry(spark, tables_dir).incidents()), "owner-counts")
        counts = counts.withColumnRenamed("ong_id", "caller_id")
        summary = BatchTable(spark, f"{out}/profile_read_summary", "request_id long, caller_id string, case_count long")

        def process(batch: DataFrame, batch_id: int) -> None:
            reads = batch.select("request_id", "caller_id").persist()
            joined = split_hot_join(reads, counts, "caller_id", "left")
            summary.write(
                joined.select("request_id", "caller_id", F.coalesce("case_count", F.lit(0)).cast("bigint").alias("case_count")), batch_id
            )
            reads.unpersist()

        run_stream(_source(spark, tables_dir, "profile_reads", source, max_files_per_trigger), process, out, ckpt)
    return summary.rows()


# ---------------------------------------------------------------- feed


FEED_ANSWERS = (
    "request_id long, page long, position int, id long, title string, description string, value decimal(8,2), "
    "ong_id string, name string, whatsapp string, email string, city string, uf string, total_count long"
)


def stream_answer_feed_reads(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer feed reads as they arrive with the rows of the requested page.
    The feed is numbered once at stream start, ids only; each micro-batch
    fetches the details of the pages it asks for."""
    out, ckpt = _paths(spark, out_dir, checkpoint, "stream-feed")
    reg = Registry(spark, tables_dir)
    incidents, ongs = reg.incidents(), reg.ongs()
    with scratch(spark):
        hot = feed_ops.hot_owners(incidents)
        numbered = feed_ops.feed_pages(incidents, ongs, PAGE_SIZE, hot).select("id", "ong_id", "page", "position")
        # Sorted by page, so that a micro-batch can skip files by their statistics.
        pages = materialize(numbered.repartitionByRange("page").sortWithinPartitions("page"), "stream-feed-pages")
        total = incidents.count()
        answers = BatchTable(spark, f"{out}/feed_answers", FEED_ANSWERS)

        def process(batch: DataFrame, batch_id: int) -> None:
            reqs = batch.select("request_id", parse_page(F.col("page")).alias("page")).where(F.col("page").isNotNull())
            reqs = reqs.persist()
            asked = reqs.agg(F.min("page").alias("low"), F.max("page").alias("high")).first()
            near = pages.where(F.col("page").between(asked["low"], asked["high"]))
            on_pages = near.join(reqs.select("page").distinct(), "page", "left_semi").persist()
            page_rows = feed_ops.with_details(on_pages, within_ranges(incidents, on_pages), ongs, hot)
            answered = split_hot_join(reqs, page_rows, "page", "inner")
            answers.write(
                answered.select(
                    "request_id", "page", "position", *feed_ops.FEED_COLUMNS, F.lit(total).cast("bigint").alias("total_count")
                ),
                batch_id,
            )
            on_pages.unpersist()
            reqs.unpersist()

        run_stream(_source(spark, tables_dir, "feed_reads", source, max_files_per_trigger), process, out, ckpt)
    return answers.rows()


# ---------------------------------------------------------------- posts


STAGED = "request_id long, status string, ong_id string, title string, description string, value decimal(8,2)"


def stream_post_cases(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate case posts as they arrive and stage each request once with
    its status; accepted cases are numbered later in batch."""
    out, ckpt = _paths(spark, out_dir, checkpoint, "stream-posts")
    ongs = Registry(spark, tables_dir).ongs()
    staged = BatchTable(spark, f"{out}/staged_case_posts", STAGED)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Parsed once per micro-batch; the cache only saves work, since a
        # lost block is recomputed from the batch.
        posts = parse_body(batch, CASE_FIELDS).persist()
        judged = writes.judge_posts(posts, ongs, strict=True)
        ok = F.col("status") == ACCEPTED
        staged.write(
            judged.select(
                "request_id",
                "status",
                F.when(ok, F.col("caller_id")).alias("ong_id"),
                F.when(ok, F.col("title")).alias("title"),
                F.when(ok, F.col("description")).alias("description"),
                F.when(ok, F.col("amount")).cast("decimal(8,2)").alias("value"),
            ),
            batch_id,
        )
        posts.unpersist()

    run_stream(_source(spark, tables_dir, "case_posts", source, max_files_per_trigger), process, out, ckpt)
    return staged.rows()


def publish_staged_posts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Stage the case-post log with the stream job, then give accepted posts
    ids in batch and append them to ``<out>/incidents.parquet``; returns all
    rows published so far.

    Issued ids are kept in ``<out>/issued_case_ids.parquet`` and written before
    the cases, so every post is published once, with one id, however often the
    job runs or breaks off.  Ids follow the highest ever used.
    """
    out, _ = _paths(spark, out_dir, checkpoint, "publish-posts")
    accepted = stream_post_cases(spark, tables_dir, out, checkpoint, source).where(F.col("status") == ACCEPTED)
    reg, ids_path, path = Registry(spark, tables_dir), f"{out}/issued_case_ids.parquet", f"{out}/incidents.parquet"
    with scratch(spark):
        before = table_or_empty(spark, ids_path, ISSUED_IDS)
        start = writes.max_case_id(reg.incidents(), reg.table("case_post_receipts").unionByName(before))
        new = accepted.select("request_id").join(before, "request_id", "left_anti")
        materialize(dense_number(new, "request_id", "id", start=start), "new-ids").write.mode("append").parquet(ids_path)
        rows = accepted.join(spark.read.parquet(ids_path), "request_id").select(*INCIDENTS.fieldNames())
        stored = table_or_empty(spark, path, INCIDENTS).select("id")
        materialize(rows.join(stored, "id", "left_anti").select(*INCIDENTS.fieldNames()), "new-cases").write.mode("append").parquet(path)
    return rows


PUBLISHED = "request_id long, status string, id long, ong_id string, title string, description string, value decimal(8,2)"
CASES = "id long, title string, description string, value decimal(8,2), ong_id string"


def published_receipts(spark: SparkSession, out: str) -> BatchTable:
    return BatchTable(spark, f"{out}/published_receipts", PUBLISHED)


def start_publishing_cases(
    spark: SparkSession,
    tables_dir: str,
    out: str,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
):
    """Publish case posts as they arrive, until the returned query is stopped
    (with ``available_now``: until all present posts are done).

    Each micro-batch judges its posts and numbers the accepted ones after the
    highest id ever used, then writes receipts to ``<out>/published_receipts``
    and, from these, cases to ``<out>/incidents``.  Receipts once complete are
    never written again: a micro-batch repeated after a stop takes its ids from
    them.  The highest id after each micro-batch is kept in ``<out>/last_case_id``.
    """
    reg = Registry(spark, tables_dir)
    ongs = reg.ongs()
    # Ids in use when the stream starts: one number, found once.
    used = reg.incidents().select("id").unionByName(reg.table("case_post_receipts").select("id"))
    highest = used.agg(F.coalesce(F.max("id"), F.lit(0)).alias("id")).first()["id"]
    receipts, cases = published_receipts(spark, out), BatchTable(spark, f"{out}/incidents", CASES)
    marks = BatchTable(spark, f"{out}/last_case_id", "id long", merge=lambda rows: rows.agg(F.max("id").alias("id")))

    def process(batch: DataFrame, batch_id: int) -> None:
        path = batch_path(receipts.path, batch_id)
        if is_complete(spark, path):
            # The ids of its requests must still reach the stream's state.
            batch.select("request_id").write.format("noop").mode("overwrite").save()
        else:
            last = marks.before(batch_id).unionByName(spark.createDataFrame([(highest,)], "id long"))
            receipts.write(writes.post(parse_body(batch, CASE_FIELDS), last, ongs), batch_id)
        written = spark.read.schema(PUBLISHED).parquet(path)
        marks.write(written.agg(F.max("id").alias("id")), batch_id)
        cases.write(writes.new_case_rows(written), batch_id)

    posts = _source(spark, tables_dir, "case_posts", source, max_files_per_trigger)
    return run_stream(posts, process, out, checkpoint or f"{out}/_checkpoint", available_now)


def stream_publish_cases(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Publish the case posts present in the log, each once and with an id never
    used before; returns one receipt per request.  ``start_publishing_cases``
    does the same and keeps running."""
    out, ckpt = _paths(spark, out_dir, checkpoint, "stream-publish")
    start_publishing_cases(spark, tables_dir, out, ckpt, source, max_files_per_trigger, available_now=True)
    return published_receipts(spark, out).rows()


# ---------------------------------------------------------------- sign-ups


SIGNED_UP = "request_id long, status string, id string, name string, email string, whatsapp string, city string, uf string"


def stream_register_ongs(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    salt: str = DEFAULT_SALT,
) -> DataFrame:
    """Register NGOs as sign-ups arrive.  Ids issued in a micro-batch avoid
    the stored ids and every id issued by earlier micro-batches; a replayed
    batch reads only earlier batches and hashes the same candidates, so an
    id once issued never changes, also across restarts."""
    out, ckpt = _paths(spark, out_dir, checkpoint, "stream-signups")
    stored = Registry(spark, tables_dir).ongs().select("id")
    receipts, ongs = BatchTable(spark, f"{out}/ong_receipts", SIGNED_UP), BatchTable(spark, f"{out}/ongs", "id string")

    def process(batch: DataFrame, batch_id: int) -> None:
        taken = stored.unionByName(ongs.before(batch_id))
        receipts.write(writes.register(parse_body(batch, ONG_FIELDS), taken, salt), batch_id)
        written = spark.read.schema(SIGNED_UP).parquet(batch_path(receipts.path, batch_id))
        ongs.write(writes.new_ong_rows(written), batch_id)

    run_stream(_source(spark, tables_dir, "ong_signups", source, max_files_per_trigger), process, out, ckpt)
    return receipts.rows()


# ---------------------------------------------------------------- deletes


DELETE_VERDICTS = "request_id long, incident_id long, status string"
# Size of the buckets that request facts are filed by.
CASES_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 16


def stream_delete_cases(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Judge delete requests as they arrive, keeping per-case state.

    The state of a case is ``first_ok``, the lowest request id by its owner
    seen so far.  Each micro-batch writes the facts of its new requests, the
    cases whose ``first_ok`` went down, and receipts: verdicts for its new
    requests plus corrected verdicts for earlier requests of cases whose
    ``first_ok`` a late request lowered.  The receipts table read back keeps
    the latest verdict per request, which equals judging the whole log at
    once.  Cases are looked up in the incidents table as it stood when the stream
    first started; that table is kept, so that restarts judge by it too.
    """
    out, ckpt = _paths(spark, out_dir, checkpoint, "stream-deletes")
    incidents = Registry(spark, tables_dir).incidents()
    owners = written_once(spark, f"{out}/case_owners", lambda: incidents.select("id", "ong_id"))
    # Request facts are filed by a hash bucket of the case id, so that a micro-batch
    # that corrects a few cases reads only their buckets.
    sized = F.greatest(F.count(F.lit(1)) / CASES_PER_BUCKET, F.lit(LEAST_BUCKETS)).cast("int")
    buckets = written_once(spark, f"{out}/case_buckets", lambda: owners.agg(sized.alias("n"))).first()["n"]
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias("case_bucket")
    facts_table = BatchTable(
        spark, f"{out}/delete_facts", "request_id long, id long, found boolean, owns boolean, case_bucket int", partition_by="case_bucket"
    )
    lowest = lambda rows: rows.groupBy("id").agg(F.min("first_ok").alias("first_ok"))
    state_table = BatchTable(spark, f"{out}/case_state", "id long, first_ok long", merge=lowest)
    receipts_table = BatchTable(spark, f"{out}/delete_receipts", DELETE_VERDICTS)

    verdict = (
        F.when(~F.col("found"), F.lit(NOT_FOUND))
        .when(F.col("first_ok").isNotNull() & (F.col("request_id") > F.col("first_ok")), F.lit(NOT_FOUND))
        .when(F.col("request_id") == F.col("first_ok"), F.lit(DELETED))
        .otherwise(F.lit(FORBIDDEN))
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        targets = writes.delete_targets(batch, owners)
        found = F.coalesce("_found", F.lit(False)).alias("found")
        facts = materialize(targets.select("request_id", "id", found, "owns", bucket), "stream-delete-facts")
        named = facts.where("found").select("id").distinct()
        before = lowest(state_table.before(batch_id).join(named, "id", "left_semi")).withColumnRenamed("first_ok", "before")
        mins = facts.where("owns").groupBy("id").agg(F.min("request_id").alias("batch_min"))
        merged = named.join(before, "id", "left").join(mins, "id", "left").withColumn("first_ok", F.least("before", "batch_min"))
        lowered = merged.where("batch_min is not null and (before is null or batch_min < before)").select("id", "first_ok")
        verdicts = [F.col("id").alias("incident_id"), verdict.alias("status")]
        new = facts.join(merged.select("id", "first_ok"), "id", "left").select("request_id", *verdicts)
        changed = lowered.select("id", "first_ok", bucket)
        corrected = facts_table.before(batch_id).join(changed, ["case_bucket", "id"]).where("request_id > first_ok")
        facts_table.write(facts, batch_id)
        state_table.write(lowered, batch_id)
        receipts_table.write(new.unionByName(corrected.select("request_id", *verdicts)), batch_id)

    run_stream(_source(spark, tables_dir, "case_deletes", source, max_files_per_trigger), process, out, ckpt)
    return latest_receipts(spark, receipts_table.path)


def latest_receipts(spark: SparkSession, table: str) -> DataFrame:
    """The latest verdict per request from a receipts table with corrections."""
    rows = read_table(spark, table, DELETE_VERDICTS, keep_batch=True)
    latest = rows.groupBy("request_id").agg(F.max_by(F.struct("incident_id", "status"), F.col(BATCH)).alias("_r"))
    return latest.select("request_id", "_r.incident_id", "_r.status")
