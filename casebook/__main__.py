"""Run one registry job from the command line.

    python -m casebook <job> <registry folder> [--out FOLDER] [--page N] [--show N]

Jobs that write put their tables under ``--out`` (default: a fresh folder
under ``spark.checkpoint.dir``); every job's result is printed or, with
``--save``, written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from casebook.plans import feed, ingest, nights, profiles, registry, repair, reports, sessions, upkeep
from casebook.session import build_session
from casebook.streaming import jobs as streams

JOBS = {
    fn.__name__: fn
    for fn in [
        feed.incident_feed_page,
        feed.answer_feed_reads,
        feed.assign_feed_pages,
        feed.count_cases,
        feed.join_cases_ongs,
        feed.feed_count_reconciliation,
        feed.export_feed_pages_json,
        registry.list_ongs,
        registry.case_values_brl,
        registry.find_orphan_cases,
        registry.audit_ong_fields,
        registry.audit_case_fields,
        sessions.answer_logons,
        profiles.profiles_for_readers,
        profiles.profile_read_summary,
        profiles.export_profiles_json,
        ingest.land_case_posts,
        ingest.land_ong_signups,
        ingest.register_ongs,
        ingest.register_ongs_checked_email,
        ingest.post_cases,
        ingest.post_cases_lenient,
        ingest.delete_cases,
        ingest.delete_cases_in_place,
        ingest.cases_after_deletes,
        ingest.lookup_case_owners,
        ingest.apply_request_log,
        nights.run_registry_nights,
        nights.publish_feed_changes,
        upkeep.group_repeat_registrations,
        upkeep.ong_activity,
        upkeep.migrate_registry,
        repair.repair_registry,
        repair.reissue_ong_ids,
        reports.needs_by_place,
        reports.trace_visits,
        streams.stream_post_cases,
        streams.stream_register_ongs,
        streams.stream_delete_cases,
        streams.stream_answer_logons,
        streams.stream_answer_feed_reads,
        streams.stream_profile_read_summary,
        streams.publish_staged_posts,
        streams.stream_publish_cases,
    ]
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="casebook", description="Run a registry job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="registry folder holding <table>.parquet")
    parser.add_argument("--out", help="output folder for jobs that write")
    parser.add_argument("--page", type=int, default=1, help="feed page for incident_feed_page")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--save", help="write the job's result as Parquet here")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    fn = JOBS[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if "out_dir" in params and args.out:
        kwargs["out_dir"] = args.out
    if "page" in params:
        kwargs["page"] = args.page
    result = fn(spark, args.tables, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
