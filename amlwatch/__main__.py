"""Command line: run a monitoring job over a folder of tables.

Examples::

    python -m amlwatch export --tables /data/aml --out /shared/aml/export
    python -m amlwatch reports --tables /data/aml --out /shared/aml/reports
    python -m amlwatch review --export /shared/aml/export --out /shared/aml/review
    python -m amlwatch monitor --tables /data/aml --cutoff 2024-07-01 --baseline /shared/aml/baseline --set-baseline
    python -m amlwatch monitor --tables /data/aml --cutoff 2024-07-01 --baseline /shared/aml/baseline
    python -m amlwatch gate --tables /data/aml
    python -m amlwatch stream-alerts --source /landing/txns --out /shared/aml/alerts --checkpoint /shared/aml/ckpt
    python -m amlwatch stream-monitor --source /landing/txns --work /shared/aml/monitor --baseline /shared/aml/baseline
    python -m amlwatch stream-velocity --source /landing/txns --work /shared/aml/velocity
    python -m amlwatch merge --source /landing/txns/2024-11-01 --store /shared/aml/store
    python -m amlwatch alert-queue --tables /data/aml --out /shared/aml/queue
    python -m amlwatch cash-reports --tables /data/aml --out /shared/aml/cash
    python -m amlwatch split-cash --tables /data/aml --out /shared/aml/cash
    python -m amlwatch suspicious --tables /data/aml --out /shared/aml/suspicious
    python -m amlwatch rule-outcomes --tables /data/aml --out /shared/aml/outcomes
    python -m amlwatch escalation --tables /data/aml --cutoff 2024-10-01 --out /shared/aml/escalation
    python -m amlwatch show customer_risk_score --tables /data/aml
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from amlwatch import schemas
from amlwatch.plans import detection, escalation, export, filings, loading, monitoring, reports, risk
from amlwatch.session import build_session

SHOWABLE = {
    **{n: getattr(detection, n) for n in (
        "flag_transactions", "derive_alerts", "detect_structuring", "rolling_velocity", "velocity_analysis",
        "amount_anomalies", "amount_anomalies_approx", "anomaly_rule_overlap", "cash_amount_bands",
        "structuring_zone_count",
    )},
    **{n: getattr(risk, n) for n in (
        "customer_risk_score", "risk_score_breakdown", "critical_customers", "risk_distribution",
        "risk_tier_share", "risk_tier_counts",
    )},
    **{n: getattr(reports, n) for n in (
        "structuring_suspects", "high_risk_jurisdiction", "alert_aging", "pep_exposure", "monthly_trend",
        "jurisdiction_exposure", "alert_kpis", "alert_breakdowns", "monthly_type_trends", "monthly_totals",
        "peak_flag_month", "amount_histogram",
    )},
    "batch_quality_checks": monitoring.batch_quality_checks,
    "ci_data_gate": monitoring.ci_data_gate,
}


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="amlwatch", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = p.add_subparsers(dest="cmd", required=True)
    s = sub.add_parser("export", help="write the inputs and derived tables as CSV")
    s.add_argument("--tables", required=True)
    s.add_argument("--out")
    s = sub.add_parser("reports", help="run the five SQL reports")
    s.add_argument("--tables", required=True)
    s.add_argument("--out")
    s = sub.add_parser("review", help="statistical review over an export")
    s.add_argument("--export", required=True)
    s.add_argument("--out")
    s = sub.add_parser("monitor", help="baseline or monitor mode")
    s.add_argument("--tables", required=True)
    s.add_argument("--cutoff", required=True, help="load-time split, ISO timestamp (UTC)")
    s.add_argument("--baseline", required=True, help="where the baseline is stored")
    s.add_argument("--set-baseline", action="store_true")
    s.add_argument("--report")
    s = sub.add_parser("gate", help="release gate; exits 1 when it fails")
    s.add_argument("--tables", required=True)
    s.add_argument("--report")
    s = sub.add_parser("stream-alerts", help="flag the feed as it arrives and append alerts")
    s.add_argument("--source", required=True)
    s.add_argument("--glob", default="*.parquet")
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--continuous", action="store_true", help="keep running (default: process what is there)")
    s = sub.add_parser("stream-monitor", help="monitor the feed as it arrives, one report per load day")
    s.add_argument("--source", required=True)
    s.add_argument("--glob", default="*.parquet")
    s.add_argument("--work", required=True, help="folder of the monitor's counts and progress")
    s.add_argument("--baseline", help="stored baseline for drift alerts")
    s.add_argument("--continuous", action="store_true", help="keep running (default: process what is there)")
    s = sub.add_parser("stream-velocity", help="watch transaction velocity as the feed arrives, one alert per customer and day")
    s.add_argument("--source", required=True)
    s.add_argument("--glob", default="*.parquet")
    s.add_argument("--work", required=True, help="folder of the watch's alerts and progress")
    s.add_argument("--continuous", action="store_true", help="keep running (default: process what is there)")
    s = sub.add_parser("merge", help="merge delivered feed files into the stored transactions")
    s.add_argument("--source", required=True, help="Parquet files of the delivery")
    s.add_argument("--store", required=True)
    for name, text in (
        ("alert-queue", "bring the alert queue up to date"),
        ("cash-reports", "report large cash transactions"),
        ("split-cash", "report cash split to stay below the reporting threshold"),
        ("suspicious", "report customers with escalated alerts"),
        ("rule-outcomes", "judge the detection rules by the analysts' decisions"),
    ):
        s = sub.add_parser(name, help=text)
        s.add_argument("--tables", required=True)
        s.add_argument("--out", required=True)
    s = sub.add_parser("escalation", help="rank newly flagged transactions by the likelihood of escalation")
    s.add_argument("--tables", required=True)
    s.add_argument("--cutoff", required=True, help="learn from what was known then, score what came later (UTC)")
    s.add_argument("--out", required=True)
    s = sub.add_parser("show", help="print one query's result")
    s.add_argument("query", choices=sorted(SHOWABLE))
    s.add_argument("--tables", required=True)
    s.add_argument("--rows", type=int, default=20)
    args = p.parse_args(argv)

    spark = build_session(master=args.master)
    if args.cmd == "export":
        export.aml_export(spark, args.tables, args.out).show(truncate=False)
    elif args.cmd == "reports":
        export.sql_report_suite(spark, args.tables, args.out).show(truncate=False)
    elif args.cmd == "review":
        export.statistical_review(spark, args.export, args.out).show(truncate=False)
    elif args.cmd == "monitor":
        if args.set_baseline:
            monitoring.monitor_set_baseline(spark, args.tables, args.cutoff, baseline_path=args.baseline).show(truncate=False)
        else:
            monitoring.monitor_batch(spark, args.tables, args.cutoff, args.baseline, args.report).show(truncate=False)
    elif args.cmd == "gate":
        try:
            print(monitoring.enforce_ci_data_gate(spark, args.tables, args.report))
        except monitoring.DataGateFailed as exc:
            print(exc, file=sys.stderr)
            return 1
    elif args.cmd == "stream-alerts":
        from amlwatch.streaming.alert_feed import start_alert_feed

        q = start_alert_feed(
            spark, args.source, args.out, args.checkpoint, args.glob, available_now=not args.continuous
        )
        q.awaitTermination()
    elif args.cmd == "stream-monitor":
        from amlwatch.sources.baseline_store import load_baseline
        from amlwatch.streaming.batch_monitor import read_reports, start_batch_monitor

        baseline = load_baseline(spark, args.baseline) if args.baseline else None
        start_batch_monitor(spark, args.source, baseline, args.work, args.glob, available_now=not args.continuous).awaitTermination()
        read_reports(spark, args.work).orderBy("load_date").show(400, truncate=False)
    elif args.cmd == "stream-velocity":
        from amlwatch.streaming.velocity_watch import read_velocity_alerts, start_velocity_watch

        start_velocity_watch(spark, args.source, args.work, args.glob, available_now=not args.continuous).awaitTermination()
        read_velocity_alerts(spark, args.work).orderBy("alert_date", "customer_id").show(truncate=False)
    elif args.cmd == "merge":
        delivery = spark.read.schema(schemas.TXNS).parquet(args.source)
        loading.transaction_merge(spark, delivery, args.store).groupBy("change").count().show()
    elif args.cmd == "alert-queue":
        loading.alert_queue_update(spark, args.tables, args.out).groupBy("status", "is_new").count().show(truncate=False)
    elif args.cmd == "cash-reports":
        loading.large_cash_reports(spark, args.tables, args.out).show(truncate=False)
    elif args.cmd == "split-cash":
        filings.split_cash_reports(spark, args.tables, args.out).show(truncate=False)
    elif args.cmd == "suspicious":
        filings.suspicious_transaction_reports(spark, args.tables, args.out).show(truncate=False)
    elif args.cmd == "rule-outcomes":
        filings.rule_outcomes(spark, args.tables, args.out).show(truncate=False)
    elif args.cmd == "escalation":
        cutoff = dt.datetime.fromisoformat(args.cutoff).replace(tzinfo=dt.timezone.utc)
        escalation.escalation_scores(spark, args.tables, cutoff, args.out).show(truncate=False)
    elif args.cmd == "show":
        SHOWABLE[args.query](spark, args.tables).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
