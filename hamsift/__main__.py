"""Run one job from the command line and store its result.

    spark-submit --py-files hamsift.zip run_hamsift.py top_spam_senders s3a://bucket/sms/ s3a://bucket/reports/top_senders
    python -m hamsift tune_nb /data/sms /data/out/tune_nb

The job reads the raw tables under ``data_dir``; its result is published as a
new version of the Parquet table at ``output`` (see ``hamsift.sources.keyed_table``).
"""

from __future__ import annotations

import argparse
import inspect

from hamsift.plans import corpus_jobs, feedback_jobs, inbound_jobs, ingest_jobs, model_jobs, stream_jobs
from hamsift.session import build_session
from hamsift.sources import keyed_table

MODULES = (corpus_jobs, feedback_jobs, inbound_jobs, ingest_jobs, model_jobs, stream_jobs)


def jobs() -> dict:
    """Every public job of the plan modules that takes ``(spark, data_dir)`` and returns a DataFrame."""
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and signature.return_annotation == "DataFrame":
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="hamsift", description="Run one hamsift job and store its result.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding sms_labelled, sms_inbound, sms_reports and sms_catalog")
    parser.add_argument("output", help="table folder; the result is published as its next version")
    args = parser.parse_args(argv)
    spark = build_session()
    result = available[args.job](spark, args.data_dir)
    version = keyed_table.write_version(result, args.output)
    print(f"{args.job}: wrote version {version} of {args.output}")


if __name__ == "__main__":
    main()
