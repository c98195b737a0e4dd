"""Command line: run a named job, or a whole workflow, over a folder of landed tables.

    python -m gradeframe job grade_quiz /data/term /out/grade_quiz
    python -m gradeframe land /exports /data/term --assignment 100001
    python -m gradeframe grade-reports /data/term /out/reports /out/grade_table
    python -m gradeframe grade-quiz /data/term /out/quiz --grace 300
    python -m gradeframe prepare-quiz /data/term /out/prep --title "Quiz 1.5"
    python -m gradeframe list
"""

from __future__ import annotations

import argparse
import inspect
import json

from gradeframe import jobs
from gradeframe.plans.runs import grade_quiz_run, grade_reports_run, land_exports_run, quiz_preparation_run
from gradeframe.policy import QuizPolicy
from gradeframe.session import build_session
from gradeframe.sinks.writers import write_table


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and n != "plan")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gradeframe")
    parser.add_argument("--master", default=None, help="Spark master when no session is provided by the platform")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    p = sub.add_parser("job")
    p.add_argument("name", choices=job_names())
    p.add_argument("data_dir")
    p.add_argument("out_dir")
    q = sub.add_parser("grade-quiz")
    q.add_argument("data_dir")
    q.add_argument("out_dir")
    q.add_argument("--grace", type=float, default=0.0)
    q.add_argument("--no-attendance", action="store_true")
    q.add_argument("--no-version", action="store_true")
    e = sub.add_parser("land")
    e.add_argument("export_dir")
    e.add_argument("data_dir")
    e.add_argument("--assignment", action="append", default=[], metavar="[COURSE/FILE=]ID",
                   help="id of the gradebook assignment that the grades of one export, or of all others, go to")
    g = sub.add_parser("grade-reports")
    g.add_argument("data_dir")
    g.add_argument("out_dir")
    g.add_argument("grade_table")
    r = sub.add_parser("prepare-quiz")
    r.add_argument("data_dir")
    r.add_argument("out_dir")
    r.add_argument("--title", default="Quiz")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = build_session(args.master or "local[*]", checkpoint_dir=args.checkpoint_dir)
    if args.command == "job":
        df = getattr(jobs, args.name)(spark, args.data_dir)
        keys = ("course_id",) if "course_id" in df.columns else ()
        write_table(df, args.out_dir, keys)
        print(json.dumps({"job": args.name, "out": args.out_dir}))
    elif args.command == "land":
        own = dict(a.rsplit("=", 1) for a in args.assignment if "=" in a)
        common = next((a for a in args.assignment if "=" not in a), None)
        print(json.dumps(land_exports_run(spark, args.export_dir, args.data_dir, common, own)))
    elif args.command == "grade-reports":
        print(json.dumps(grade_reports_run(spark, args.data_dir, args.out_dir, args.grade_table)))
    elif args.command == "grade-quiz":
        policy = QuizPolicy(grace_seconds=args.grace, enforce_attendance=not args.no_attendance,
                            enforce_version=not args.no_version)
        print(json.dumps(grade_quiz_run(spark, args.data_dir, args.out_dir, policy=policy)))
    else:
        print(json.dumps(quiz_preparation_run(spark, args.data_dir, args.out_dir, args.title)))


if __name__ == "__main__":
    main()
