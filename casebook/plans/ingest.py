"""Jobs that land request logs and apply them to the registry: sign-ups,
case posts and deletes, and the nightly run that applies all three.

Jobs that write take an output folder; it defaults to a fresh folder under
the session's work folder.  Written tables follow the registry layout
(``<folder>/<name>.parquet``).  Jobs that only add rows may be given the
registry folder itself; jobs that write a new ``incidents`` table refuse it, as
they read the old one meanwhile.  Receipts are written before the rows they describe, and
those rows are taken from the written receipts, so a retried or recomputed
step cannot issue different ids.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import writes
from casebook.schemas import CASE_FIELDS, INCIDENTS, ISSUED_IDS, ONG_FIELDS, TABLES
from casebook.session import materialize, new_output_dir, scratch
from casebook.sources.case_store import CaseStore
from casebook.sources.id_ranges import reserve_ids
from casebook.sources.requests import distinct_requests, land_log
from casebook.sources.tables import Registry, folder_names, is_complete, read_back, refuse_overwrite, table_or_empty, write_table

# Salt of the hashed NGO keys.  A fixed salt makes a run repeatable; give
# each new batch its own salt in production.
DEFAULT_SALT = "casebook"


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return (out_dir or new_output_dir(spark, job)).rstrip("/")


def _save(df: DataFrame, out: str, name: str, mode: str = "overwrite") -> DataFrame:
    path = write_table(df, f"{out}/{name}.parquet", mode)
    return read_back(df.sparkSession, path)


# ---------------------------------------------------------------- landing


def land_case_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the case-post log as typed rows: one row per request id, body
    parsed into title, description and value, malformed bodies flagged."""
    out = _out(spark, out_dir, "land-case-posts")
    landed = land_log(Registry(spark, tables_dir).table("case_posts"), CASE_FIELDS)
    cols = ["request_id", "received_at", "caller_id", "malformed", *CASE_FIELDS]
    return _save(landed.select(*cols), out, "case_posts_landed")


def land_ong_signups(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the sign-up log as typed rows: one row per request id, body
    parsed into the five form fields, malformed bodies flagged."""
    out = _out(spark, out_dir, "land-ong-signups")
    landed = land_log(Registry(spark, tables_dir).table("ong_signups"), ONG_FIELDS)
    cols = ["request_id", "received_at", "malformed", *ONG_FIELDS]
    return _save(landed.select(*cols), out, "ong_signups_landed")


# ---------------------------------------------------------------- sign-ups


def register_signups(
    signups_log: DataFrame, ongs: DataFrame, out: str, salt: str = DEFAULT_SALT, check_email: bool = False
) -> DataFrame:
    """Judge and register a sign-up log: write receipts, append accepted NGOs
    to ``<out>/ongs.parquet``, return the receipts."""
    signups = land_log(signups_log, ONG_FIELDS)
    with scratch(signups.sparkSession):
        receipts = _save(writes.register(signups, ongs, salt, check_email), out, "ong_receipts")
        write_table(writes.new_ong_rows(receipts), f"{out}/ongs.parquet", "append")
    return receipts


def register_ongs(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Register NGOs from the sign-up log: validate each form, issue accepted
    ones a new unique 8-hex id, append them to ongs and return one receipt
    per request.  Email format is not checked, as the server never did."""
    reg = Registry(spark, tables_dir)
    out = _out(spark, out_dir, "register-ongs")
    return register_signups(reg.table("ong_signups"), reg.ongs(), out, salt)


def register_ongs_checked_email(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, salt: str = DEFAULT_SALT
) -> DataFrame:
    """As ``register_ongs``, also rejecting emails the sign-up form's rule
    refuses (status ``bad_email``)."""
    reg = Registry(spark, tables_dir)
    out = _out(spark, out_dir, "register-ongs-email")
    return register_signups(reg.table("ong_signups"), reg.ongs(), out, salt, check_email=True)


# ---------------------------------------------------------------- posts


def _store_posted(spark: SparkSession, out: str, run: str, resumed: bool = False) -> None:
    """Append what the run ``run`` posted: first the ids, then the cases.  A run
    that broke off here is resumed by adding only what is not there yet."""
    new = read_back(spark, f"{out}/case_posts_judged/{run}").where("new")
    tables = {"case_post_receipts": new.select("request_id", "id"), "incidents": writes.new_case_rows(new)}
    for name, rows in tables.items():
        path = f"{out}/{name}.parquet"
        if resumed:
            there = table_or_empty(spark, path, TABLES[name]).select("id")
            rows = materialize(rows.join(there, "id", "left_anti").select(*rows.columns), "resumed-posts")
        write_table(rows, path, "append")
    write_table(spark.range(1), f"{out}/case_posts_stored/{run}")


def post_case_log(
    posts_log: DataFrame,
    incidents: DataFrame,
    ongs: DataFrame | None,
    out: str,
    strict: bool = True,
    issued: DataFrame | None = None,
    reservations: str | None = None,
) -> DataFrame:
    """Judge and number a case-post log; write its receipts, append accepted
    cases to ``<out>/incidents.parquet`` and their ids to
    ``<out>/case_post_receipts.parquet``; return the receipts.

    A request is posted once, however often its log is run: it keeps the id it
    has.  A run that broke off is brought to its end by the next one.  One run at
    a time may write to ``out``; runs that post to other folders at the same time
    share the folder ``reservations``, from which each takes ids of its own.
    """
    spark = posts_log.sparkSession
    judged = f"{out}/case_posts_judged"
    runs = [run for run in sorted(folder_names(spark, judged)) if is_complete(spark, f"{judged}/{run}")]
    with scratch(spark):
        if runs and not is_complete(spark, f"{out}/case_posts_stored/{runs[-1]}"):
            _store_posted(spark, out, runs[-1], resumed=True)
        run = f"{int(runs[-1]) + 1 if runs else 0:08d}"
        known = table_or_empty(spark, f"{out}/case_post_receipts.parquet", ISSUED_IDS)
        used = known if issued is None else issued.unionByName(known)
        reserve = partial(reserve_ids, spark, reservations) if reservations else None
        receipts = writes.post(land_log(posts_log, CASE_FIELDS), incidents, ongs, strict, used, known=known, reserve=reserve)
        is_new = F.coalesce(F.col("id") > writes.max_case_id(incidents, used), F.lit(False))
        path = write_table(receipts.withColumn("new", is_new), f"{judged}/{run}")
        _store_posted(spark, out, run)
    return read_back(spark, path).drop("new")


def post_cases(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, reservations: str | None = None
) -> DataFrame:
    """Post funding cases from the post log: validate each (amount, lengths,
    owner), number accepted ones after the highest id ever issued (and, given the
    folder ``reservations``, ever reserved there), append them and return one
    receipt per request."""
    reg = Registry(spark, tables_dir)
    out = _out(spark, out_dir, "post-cases")
    return post_case_log(reg.table("case_posts"), reg.incidents(), reg.ongs(), out, issued=reg.table("case_post_receipts"), reservations=reservations)


def post_cases_lenient(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post cases as the web service stores them: no length or owner
    checks, so long text and orphan owners are accepted."""
    reg = Registry(spark, tables_dir)
    out = _out(spark, out_dir, "post-cases-lenient")
    return post_case_log(reg.table("case_posts"), reg.incidents(), None, out, strict=False)


# ---------------------------------------------------------------- deletes


def _delete_targets(reg: Registry) -> DataFrame:
    return writes.delete_targets(distinct_requests(reg.table("case_deletes")), reg.incidents())


def lookup_case_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct delete request, the owner of the case it names (the
    check made before any delete), or NULL when no stored case has the id."""
    targets = _delete_targets(Registry(spark, tables_dir))
    return targets.select("request_id", F.col("id").alias("incident_id"), "owner")


def cases_after_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incidents table as it stands after the delete log is applied."""
    reg = Registry(spark, tables_dir)
    return writes.surviving_cases(reg.incidents(), _delete_targets(reg))


def judge_delete_log(deletes_log: DataFrame, incidents: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Judge a delete log: write its receipts to ``<out>``; return them (as
    read back) and the delete targets, from which survivors follow."""
    targets = materialize(writes.delete_targets(distinct_requests(deletes_log), incidents), "delete-targets")
    receipts = _save(writes.authorize_deletes(targets), out, "case_delete_receipts")
    return receipts, targets


def delete_cases(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply logged delete requests: a case is deleted only at its owner's
    request, in arrival order.  Writes the surviving incidents to a new
    location (the input is left unchanged) and returns one receipt per request."""
    reg = Registry(spark, tables_dir)
    out = _out(spark, out_dir, "delete-cases")
    refuse_overwrite(spark, tables_dir, out)
    incidents = reg.incidents()
    with scratch(spark):
        receipts, targets = judge_delete_log(reg.table("case_deletes"), incidents, out)
        write_table(writes.surviving_cases(incidents, targets), f"{out}/incidents.parquet")
    return receipts


def delete_cases_in_place(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete cases at their owners' request within a stored case table, at a
    cost that follows the number of deletes; returns the deleted cases.

    The table lies in the output folder and starts as a copy of the registry's
    ``incidents``; later runs with the same folder go on with it.  The registry
    read stays as it is.
    """
    reg = Registry(spark, tables_dir)
    out = _out(spark, out_dir, "stored-cases")
    refuse_overwrite(spark, tables_dir, out)
    store = CaseStore(spark, out)
    if not store.exists():
        store.create(reg.incidents(), reg.ongs())
    return store.delete(reg.table("case_deletes"), reg.ongs())


# ---------------------------------------------------------------- nightly run


def apply_request_log(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Nightly run over a log window: register sign-ups, post cases and apply
    deletes, each judged against the tables as stored before the run.

    Writes a complete registry to the output folder, from which the next
    night can start: all ``ongs``, old and new, and the new ``incidents``
    (surviving stored cases plus accepted posts), all case ids ever issued, and
    the three receipt tables.  Returns the new incidents table.  The output folder must not be
    the registry itself, which stays as it is.
    """
    reg = Registry(spark, tables_dir)
    out = _out(spark, out_dir, "apply-request-log")
    refuse_overwrite(spark, tables_dir, out)
    ongs, incidents = reg.ongs(), reg.incidents()
    with scratch(spark):
        write_table(ongs, f"{out}/ongs.parquet")
        register_signups(reg.table("ong_signups"), ongs, out, salt)
        posts = land_log(reg.table("case_posts"), CASE_FIELDS)
        posted = _save(writes.post(posts, incidents, ongs, strict=True), out, "case_posts_judged")
        issued = table_or_empty(spark, reg.path("case_post_receipts"), ISSUED_IDS)
        new_ids = posted.where("id is not null").select("request_id", "id")
        write_table(issued.unionByName(new_ids), f"{out}/case_post_receipts.parquet")
        _, targets = judge_delete_log(reg.table("case_deletes"), incidents, out)
        survivors = writes.surviving_cases(incidents, targets)
        new_table = survivors.unionByName(writes.new_case_rows(posted))
        return _save(new_table.select(*[f.name for f in INCIDENTS.fields]), out, "incidents")


# DuckDB statements stating what these jobs return.  They share the parsing
# rules: strict JSON, exact keys, trimmed amounts rounded half up.
_POSTS_PARSED = """
WITH r AS (SELECT DISTINCT request_id, received_at, caller_id, body FROM case_posts),
p AS (SELECT *, try(json(body)) AS j FROM r),
f AS (
  SELECT request_id, caller_id,
         body IS NULL OR j IS NULL OR json_type(j) <> 'OBJECT' AS malformed,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.title') <> 'NULL' THEN
           CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title')
                ELSE json_extract(j, '$.title')::VARCHAR END END AS title,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.description') <> 'NULL' THEN
           CASE WHEN json_type(j, '$.description') = 'VARCHAR' THEN json_extract_string(j, '$.description')
                ELSE json_extract(j, '$.description')::VARCHAR END END AS description,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.value') <> 'NULL' THEN
           CASE WHEN json_type(j, '$.value') = 'VARCHAR' THEN json_extract_string(j, '$.value')
                ELSE json_extract(j, '$.value')::VARCHAR END END AS value
  FROM p),
a AS (
  SELECT *, regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS v FROM f),
b AS (
  SELECT *, CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN round(TRY_CAST(v AS DECIMAL(38,18)), 2) END AS amount FROM a)
"""

POST_CASES_SQL = _POSTS_PARSED + """,
s AS (
  SELECT b.*,
    CASE WHEN malformed THEN 'malformed'
         WHEN caller_id IS NULL OR title IS NULL OR description IS NULL OR value IS NULL THEN 'missing_field'
         WHEN amount IS NULL OR abs(amount) >= 1000000 THEN 'bad_amount'
         WHEN length(title) > 255 OR length(description) > 255 THEN 'too_long'
         WHEN NOT EXISTS (SELECT 1 FROM ongs o WHERE o.id = b.caller_id) THEN 'unknown_owner'
         ELSE 'accepted' END AS status
  FROM b),
m AS (SELECT coalesce(max(id), 0) AS m FROM (SELECT id FROM incidents UNION ALL SELECT id FROM case_post_receipts))
SELECT request_id, status,
       CASE WHEN status = 'accepted' THEN (SELECT m FROM m) +
            row_number() OVER (PARTITION BY status = 'accepted' ORDER BY request_id) END::BIGINT AS id,
       CASE WHEN status = 'accepted' THEN caller_id END AS ong_id,
       CASE WHEN status = 'accepted' THEN title END AS title,
       CASE WHEN status = 'accepted' THEN description END AS description,
       CASE WHEN status = 'accepted' THEN amount END::DECIMAL(8,2) AS value
FROM s
"""

# The same posts, numbered after the highest id still stored.
POST_AFTER_STORED_SQL = POST_CASES_SQL.replace(
    "(SELECT id FROM incidents UNION ALL SELECT id FROM case_post_receipts)", "incidents"
)

POST_CASES_LENIENT_SQL = POST_AFTER_STORED_SQL.replace(
    "         WHEN length(title) > 255 OR length(description) > 255 THEN 'too_long'\n", ""
).replace("         WHEN NOT EXISTS (SELECT 1 FROM ongs o WHERE o.id = b.caller_id) THEN 'unknown_owner'\n", "")

_DELETE_TARGETS = """
WITH r AS (SELECT DISTINCT request_id, incident_id, caller_id FROM case_deletes),
t AS (SELECT request_id, caller_id,
             CASE WHEN regexp_full_match(incident_id, '-?[0-9]+') THEN TRY_CAST(incident_id AS BIGINT) END AS id
      FROM r),
l AS (SELECT t.*, i.ong_id AS owner, i.id IS NOT NULL AS found,
             coalesce(t.caller_id = i.ong_id, false) AS owns
      FROM t LEFT JOIN incidents i ON i.id = t.id)
"""

CASE_OWNERS_SQL = _DELETE_TARGETS + "SELECT request_id, id AS incident_id, owner FROM l"

DELETE_RECEIPTS_SQL = _DELETE_TARGETS + """,
f AS (SELECT id, min(request_id) AS first_ok FROM l WHERE owns GROUP BY id)
SELECT l.request_id, l.id AS incident_id,
       CASE WHEN NOT l.found THEN 'not_found'
            WHEN f.first_ok IS NOT NULL AND l.request_id > f.first_ok THEN 'not_found'
            WHEN l.request_id = f.first_ok THEN 'deleted'
            ELSE 'forbidden' END AS status
FROM l LEFT JOIN f ON f.id = l.id
"""

CASES_DELETED_SQL = _DELETE_TARGETS + """,
f AS (SELECT id, min(request_id) AS request_id FROM l WHERE owns GROUP BY id)
SELECT i.*, f.request_id,
       (SELECT any_value(d.received_at) FROM case_deletes d WHERE d.request_id = f.request_id)::TIMESTAMP AS deleted_at
FROM f JOIN incidents i ON i.id = f.id
"""

CASES_AFTER_DELETES_SQL = _DELETE_TARGETS + """
SELECT * FROM incidents WHERE id NOT IN (SELECT id FROM l WHERE owns)
"""

APPLY_REQUEST_LOG_SQL = (
    "SELECT id, title, description, value, ong_id FROM ("
    + CASES_AFTER_DELETES_SQL
    + ")\nUNION ALL\nSELECT id, title, description, value, ong_id FROM ("
    + POST_AFTER_STORED_SQL
    + ") WHERE status = 'accepted'\n"
)

STAGED_POSTS_SQL = (
    "SELECT request_id, status, ong_id, title, description, value FROM ("
    + POST_CASES_SQL
    + ")\n"
)

LANDED_POSTS_SQL = _POSTS_PARSED + """
SELECT request_id, caller_id, malformed, title, description, value FROM f
"""

LANDED_SIGNUPS_SQL = """
WITH r AS (SELECT DISTINCT request_id, body FROM ong_signups),
p AS (SELECT *, try(json(body)) AS j FROM r)
SELECT request_id,
       body IS NULL OR j IS NULL OR json_type(j) <> 'OBJECT' AS malformed,
""" + ",\n".join(
    f"""       CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.{c}') <> 'NULL' THEN
         CASE WHEN json_type(j, '$.{c}') = 'VARCHAR' THEN json_extract_string(j, '$.{c}')
              ELSE json_extract(j, '$.{c}')::VARCHAR END END AS {c}"""
    for c in ONG_FIELDS
) + "\nFROM p\n"

ACCEPTED_POSTS_SQL = (
    "SELECT id, title, description, value, ong_id FROM ("
    + POST_CASES_SQL
    + ") WHERE status = 'accepted'\n"
)
