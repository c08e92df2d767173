"""Command-line entry point: ``python -m tagstream.llm REPORT --data DIR``."""

import argparse
from collections.abc import Sequence

from tagstream.llm import jobs
from tagstream.session import get_session

REPORTS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.quality_rule_report,
        jobs.quality_scores,
        jobs.language_model_scores,
        jobs.common_line_report,
        jobs.near_duplicate_groups,
        jobs.repeated_substring_report,
        jobs.contamination_report,
        jobs.encoded_documents,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the ready-made reports on a folder of corpus tables."""
    parser = argparse.ArgumentParser(prog="tagstream.llm", description=main.__doc__)
    parser.add_argument(
        "report", choices=REPORTS, metavar="report", help="one of: %(choices)s"
    )
    parser.add_argument("--data", required=True, help="the folder of tables")
    parser.add_argument(
        "--output", help="a new folder for the result, which is otherwise printed"
    )
    args = parser.parse_args(argv)
    result = REPORTS[args.report](get_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
