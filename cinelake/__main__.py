"""Run a job from the command line.

    spark-submit --py-files cinelake.zip cinelake/__main__.py batch_job <tables folder>
    python -m cinelake <job name> <tables folder> [--show N]
    python -m cinelake serve_stream_job <tables folder> --warehouse <folder> (--servers <host:port> --topic <name> | --landing <folder>)

The query's result is written as parquet under the session's shared
checkpoint folder (or shown), and its location printed. ``serve_stream_job``
instead keeps three tables up to date from a topic, or from record files as they
land, until it is stopped or one of its queries ends; started again with the
same warehouse it carries on where it was.
"""

from __future__ import annotations

import argparse

from cinelake.plans import analytics, feed, history, io, overview, quality, recommend, serving, streams
from cinelake.plans.stream_job import serve_stream_job
from cinelake.session import build_session, new_run_dir, shuffle_partitions_for
from cinelake.sources.paths import stored_bytes
from cinelake.sources.tables import read_movies
from cinelake.streaming.sources import kafka_feed_stream, record_file_stream

JOBS = {
    "batch_job": history.batch_job,
    "stream_job": streams.stream_job,
    "result_table_counts": overview.result_table_counts,
    "clean_events": history.clean_events_query,
    "enrich_events": history.enrich_events_query,
    "user_averages": history.user_averages_query,
    "movie_averages_enriched": history.movie_averages_enriched_query,
    "event_quality_profile": quality.event_quality_profile,
    "quarantine_bad_events": quality.quarantine_bad_events,
    "daily_active_users": analytics.daily_active_users,
    "user_sessions": analytics.user_sessions,
    "feed_partition_lag": feed.feed_partition_lag,
    "serving_view_user_averages": serving.serving_view_user_averages,
    "upsert_user_averages": serving.upsert_user_averages,
    "dimension_refresh": io.dimension_refresh,
    "similar_movies": recommend.similar_movies,
    "top_n_recommendations": recommend.top_n_recommendations,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinelake")
    parser.add_argument("job", choices=[*sorted(JOBS), "serve_stream_job"])
    parser.add_argument("folder", help="folder holding the input tables as parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    live = parser.add_argument_group("serve_stream_job")
    live.add_argument("--warehouse", help="shared folder of the three tables and their progress")
    live.add_argument("--servers", help="brokers of the topic")
    live.add_argument("--topic", help="topic of feed records")
    live.add_argument("--landing", help="folder in which record files land, in place of a topic")
    live.add_argument("--every", default="10 seconds", help="how often to look for new records")
    live.add_argument("--count-late", action="store_true", help="also count the rows that come too late for the averages")
    args = parser.parse_args(argv)
    if args.job == "serve_stream_job" and not (args.warehouse and (args.landing or (args.servers and args.topic))):
        parser.error("serve_stream_job needs --warehouse and either --landing or --servers and --topic")
    spark = build_session()
    if args.job == "serve_stream_job":
        records = record_file_stream(spark, args.landing) if args.landing else kafka_feed_stream(spark, args.servers, args.topic)
        serve_stream_job(records, read_movies(spark, args.folder), args.warehouse, args.every, args.count_late)
        return
    partitions = shuffle_partitions_for(stored_bytes(spark, args.folder))
    if int(spark.conf.get("spark.sql.shuffle.partitions")) < partitions:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    result = JOBS[args.job](spark, args.folder)
    if args.show:
        result.show(args.show, truncate=False)
        return
    out = new_run_dir(spark, f"{args.job}-result")
    result.write.parquet(out)
    print(out)


if __name__ == "__main__":
    main()
