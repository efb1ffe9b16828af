"""Command line for the writing jobs.

Run with ``spark-submit -m clientlens.cli JOB ...`` or ``python -m clientlens.cli
JOB ...``. Input and output locations are arguments; every job replaces earlier
output at its target. Cluster settings (executors, ``spark.checkpoint.dir``)
come from the Spark configuration the command is launched with.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from clientlens import rules


def _session(job: str) -> SparkSession:
    return SparkSession.builder.appName(f"clientlens-{job}").getOrCreate()


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="clientlens", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, *args: str) -> argparse.ArgumentParser:
        sp = sub.add_parser(name, help=help_text)
        for a in args:
            sp.add_argument(f"--{a}", required=True)
        return sp

    sp = job("enrich", "cleanse and enrich main-list customers into Parquet", "customers", "lookups", "out")
    sp.add_argument("--list-id", type=int, default=rules.MAIN_LIST_ID)
    sp.add_argument("--as-of", default=rules.AS_OF)
    sp.add_argument("--files", type=int)
    sp = job("export", "export main-list customers as gzip CSV with a header", "customers", "lookups", "out")
    sp.add_argument("--list-id", type=int, default=rules.MAIN_LIST_ID)
    sp.add_argument("--exclude", nargs="*", default=list(rules.EXCLUDED_EMAIL_SUBSTRINGS), help="drop emails that hold any of these")
    sp.add_argument("--files", type=int, help="number of files; one sends all rows through one task")
    sp = job("score", "score affluence of main-list customers into Parquet", "customers", "sales", "lookups", "out")
    sp.add_argument("--list-id", type=int, default=rules.MAIN_LIST_ID)
    sp.add_argument("--as-of", default=rules.AS_OF)
    sp.add_argument("--year", type=int, default=rules.THRESHOLD_YEAR)
    sp.add_argument("--quantile", type=float, default=rules.THRESHOLD_QUANTILE)
    sp.add_argument("--files", type=int)
    sp = job("profiles", "write one complete profile per main-list customer", "customers", "sales", "lookups", "out")
    sp.add_argument("--list-id", type=int, default=rules.MAIN_LIST_ID)
    sp.add_argument("--as-of", default=rules.AS_OF)
    sp.add_argument("--year", type=int, default=rules.THRESHOLD_YEAR)
    sp.add_argument("--files", type=int)
    sp = job("mailing-list", "list affluent private customers by email address", "customers", "sales", "lookups", "out")
    sp.add_argument("--exclude", nargs="*", default=list(rules.EXCLUDED_EMAIL_SUBSTRINGS), help="drop addresses that hold any of these")
    sp.add_argument("--threshold", type=float, default=rules.AFFLUENCE_THRESHOLD)
    sp.add_argument("--files", type=int)
    sp = job("compare-scores", "compare two scoring runs of main-list customers", "customers", "sales", "lookups", "out")
    for run in ("earlier", "later"):
        sp.add_argument(f"--{run}-year", type=int, required=True, help=f"threshold year of the {run} run")
        sp.add_argument(f"--{run}-as-of", required=True, help=f"scoring date of the {run} run")
    sp.add_argument("--list-id", type=int, default=rules.MAIN_LIST_ID)
    sp.add_argument("--files", type=int)
    sp = job("score-history", "write the affluence scores of every month as validity ranges", "customers", "sales", "lookups", "out")
    sp.add_argument("--first-run", required=True, help="first scoring date, the first day of a month")
    sp.add_argument("--last-run", required=True, help="last scoring date, the first day of a month")
    sp.add_argument("--list-id", type=int, default=rules.MAIN_LIST_ID)
    sp.add_argument("--files", type=int)
    sp = job("score-people", "score each person once over all their accounts", "customers", "sales", "lookups", "out", "accounts")
    sp.add_argument("--list-id", type=int, default=rules.MAIN_LIST_ID)
    sp.add_argument("--as-of", default=rules.AS_OF)
    sp.add_argument("--year", type=int, default=rules.THRESHOLD_YEAR)
    sp.add_argument("--files", type=int)
    sp = job("anonymous-scores", "write affluence scores that identify nobody", "customers", "sales", "lookups", "out")
    sp.add_argument("--min-customers", type=int, default=10, help="customers who share gender, age group and area at least")
    sp.add_argument("--files", type=int)
    sp = job("segments", "divide buyers into marketing segments", "customers", "sales", "lookups", "out")
    sp.add_argument("--segments", type=int, default=5)
    sp.add_argument("--as-of", required=True, help="date from which the days since the last purchase count")
    sp.add_argument("--files", type=int)
    job("learn-names", "learn first-name genders from customers as a JSON lookup", "customers", "lookups", "out")
    job("census-income", "build the census income lookup from published census tables", "tables", "out")
    sp = job("predict-top-spenders", "predict a year's top spenders from earlier sales", "sales", "out")
    sp.add_argument("--year", type=int, default=rules.THRESHOLD_YEAR)
    sp = job("sales-versions", "write each sale with the customer record version in force", "sales", "customers", "out")
    sp.add_argument("--files", type=int)
    sp = job("quarantine", "split customer rows into accepted and rejected outputs", "customers", "accepted", "rejected")
    sp.add_argument("--list-id", type=int, default=rules.MAIN_LIST_ID)
    job("import", "load CSV exports of customers and sales into Parquet tables", "customers", "sales", "out")
    job("history", "write the customer version history keyed by id and version", "customers", "out")
    job("merge", "merge a customer batch into the customer master table", "master", "batch")
    job("dedupe-sales", "write sales facts with re-sent copies removed", "sales", "out")
    sp = job("stream-enrich", "enrich customer files as they arrive", "source", "lookups", "out", "checkpoint")
    sp.add_argument("--processing-time", help="keep running with this trigger interval, e.g. '1 minute'")
    sp = job("stream-spend", "maintain yearly spend as sales files arrive", "source", "changes", "checkpoint")
    sp.add_argument("--processing-time", help="keep running with this trigger interval, e.g. '1 minute'")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = _session(args.job)
    if args.job == "enrich":
        from clientlens.plans.enrichment import run_enrich_customers

        run_enrich_customers(spark, args.customers, args.lookups, args.out, args.list_id, args.as_of, args.files)
    elif args.job == "export":
        from clientlens.plans.export import run_export_customers

        run_export_customers(spark, args.customers, args.lookups, args.out, args.list_id, tuple(args.exclude), args.files)
    elif args.job == "score":
        from clientlens.plans.affluence import run_score_affluence

        run_score_affluence(
            spark, args.customers, args.sales, args.lookups, args.out, args.files,
            list_id=args.list_id, as_of=args.as_of, year=args.year, q=args.quantile,
        )
    elif args.job == "profiles":
        from clientlens.plans.profiles import run_customer_profiles

        run_customer_profiles(
            spark, args.customers, args.sales, args.lookups, args.out, args.files,
            list_id=args.list_id, as_of=args.as_of, year=args.year,
        )
    elif args.job == "mailing-list":
        from clientlens.plans.profiles import run_mailing_list

        run_mailing_list(
            spark, args.customers, args.sales, args.lookups, args.out, args.threshold, tuple(args.exclude), args.files
        )
    elif args.job == "compare-scores":
        from clientlens.plans.profiles import run_affluence_changes

        run_affluence_changes(
            spark, args.customers, args.sales, args.lookups, args.out, args.files, list_id=args.list_id,
            earlier=(args.earlier_year, args.earlier_as_of), later=(args.later_year, args.later_as_of),
        )
    elif args.job == "score-history":
        from clientlens.plans.history import run_score_history

        run_score_history(
            spark, args.customers, args.sales, args.lookups, args.out, args.files,
            first_run=args.first_run, last_run=args.last_run, list_id=args.list_id,
        )
    elif args.job == "score-people":
        from clientlens.plans.people import run_score_people

        run_score_people(
            spark, args.customers, args.sales, args.lookups, args.out, args.accounts, args.files,
            list_id=args.list_id, as_of=args.as_of, year=args.year,
        )
    elif args.job == "anonymous-scores":
        from clientlens.plans.sharing import run_anonymous_score_extract

        withheld = run_anonymous_score_extract(
            spark, args.customers, args.sales, args.lookups, args.out, args.min_customers, args.files
        )
        print(json.dumps({"withheld": withheld}))
    elif args.job == "segments":
        from clientlens.plans.segments import run_segment_customers

        run_segment_customers(
            spark, args.customers, args.sales, args.lookups, args.out, args.segments, args.as_of, args.files
        ).show()
    elif args.job == "learn-names":
        from clientlens.plans.lexicons import run_learn_first_name_genders

        run_learn_first_name_genders(spark, args.customers, args.lookups, args.out)
    elif args.job == "census-income":
        from clientlens.plans.lexicons import write_census_income

        write_census_income(spark.read.parquet(args.tables), args.out)
    elif args.job == "predict-top-spenders":
        from clientlens.plans.prediction import run_predict_top_spenders

        print(json.dumps({"area_under_roc": run_predict_top_spenders(spark, args.sales, args.out, args.year)}))
    elif args.job == "sales-versions":
        from clientlens.plans.versions import write_sales_with_version

        write_sales_with_version(spark, args.sales, args.customers, args.out, args.files)
    elif args.job == "quarantine":
        from clientlens.plans.quality import run_quarantine

        run_quarantine(spark, args.customers, args.accepted, args.rejected, args.list_id)
    elif args.job == "import":
        from clientlens.plans.imports import import_exports

        import_exports(spark, args.customers, args.sales, args.out)
    elif args.job == "history":
        from clientlens.plans.versions import write_version_history

        write_version_history(spark, args.customers, args.out)
    elif args.job == "merge":
        from clientlens.plans.versions import CustomerMaster
        from clientlens.sources.tables import read_customer_records

        report = CustomerMaster(spark, args.master).merge(read_customer_records(spark, args.batch))
        print(json.dumps(report.__dict__))
    elif args.job == "dedupe-sales":
        from clientlens.plans.spend import run_dedupe_sales_facts

        print(json.dumps({"copies_removed": run_dedupe_sales_facts(spark, args.sales, args.out)}))
    elif args.job == "stream-enrich":
        from clientlens.streaming.enrich import start_enrich_stream

        start_enrich_stream(
            spark, args.source, args.lookups, args.out, args.checkpoint, processing_time=args.processing_time
        ).awaitTermination()
    elif args.job == "stream-spend":
        from clientlens.streaming.spend import start_yearly_spend_stream

        start_yearly_spend_stream(
            spark, args.source, args.changes, args.checkpoint, processing_time=args.processing_time
        ).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
