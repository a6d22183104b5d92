"""Command-line entry points for the jobs that write to a path.

    python -m tabulon generate-people --vocabulary DIR --rows N --seed S --out PATH
    python -m tabulon profile-report --input DIR --out PATH
    python -m tabulon score-intake --input DIR --out PATH
"""

from __future__ import annotations

import argparse

from tabulon.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tabulon")
    sub = parser.add_subparsers(dest="job", required=True)
    gen = sub.add_parser("generate-people", help="write a seeded synthetic people table as CSV")
    gen.add_argument("--vocabulary", required=True, help="folder holding vocabulary.parquet")
    gen.add_argument("--rows", type=int, required=True)
    gen.add_argument("--seed", type=int, default=42)
    gen.add_argument("--out", required=True)
    rep = sub.add_parser("profile-report", help="write the 17-table profile of people.parquet")
    rep.add_argument("--input", required=True, help="folder holding people.parquet and expected_shares.parquet")
    rep.add_argument("--out", required=True)
    sco = sub.add_parser("score-intake", help="score intake.parquet with the tuned patient tree")
    sco.add_argument("--input", required=True, help="folder holding patients.parquet and intake.parquet")
    sco.add_argument("--out", required=True)
    for job in (gen, rep, sco):
        job.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "generate-people":
        from tabulon.plans.generate import write_generated_people

        rows = write_generated_people(spark, args.vocabulary, args.rows, args.seed, args.out).count()
    elif args.job == "profile-report":
        from tabulon.plans.people import write_profile_report

        rows = write_profile_report(spark, args.input, args.out).count()
    else:
        from tabulon.plans.patient_tree import score_intake

        rows = score_intake(spark, args.input, args.out).count()
    print(f"{args.job}: {rows} rows written to {args.out}")


if __name__ == "__main__":
    main()
