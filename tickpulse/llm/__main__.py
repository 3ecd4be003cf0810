"""Command-line entry point: ``python -m tickpulse.llm <report> <data folder> <output folder>``."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickpulse.llm.decontamination import contamination_report
from tickpulse.llm.jaccard import near_duplicate_report
from tickpulse.llm.language_model import likelihood_report
from tickpulse.llm.licenses import license_report
from tickpulse.llm.packing import packed_corpus
from tickpulse.llm.quality import quality_report
from tickpulse.llm.repeats import repeat_removal_report
from tickpulse.llm.secret_scan import secret_report
from tickpulse.session import build_session

REPORTS = {
    report.__name__: report
    for report in (
        secret_report,
        quality_report,
        packed_corpus,
        repeat_removal_report,
        license_report,
        likelihood_report,
        near_duplicate_report,
        contamination_report,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m tickpulse.llm",
        description="Run one operator over a corpus and write its report as Parquet.",
        epilog="\n".join(
            f"{name}\n    {report.__doc__}" for name, report in REPORTS.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=REPORTS, metavar="report", help="one of those listed below"
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, and labels or benchmark where they are needed",
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    REPORTS[args.report](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
