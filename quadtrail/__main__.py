"""Turn CSV exports into the engagement timeline and the referral, cohort and outcome reports."""

import argparse
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from quadtrail.plans.report_run import ReportRun
from quadtrail.plans.settings import REPORT_INPUTS, RunSettings, SettingsError
from quadtrail.session import build_session
from quadtrail.sources.csv_records import BrokenExport


def main(argv: Sequence[str] | None = None) -> None:
    """Run the reports configured in a settings file and print each output's status and path."""
    parser = argparse.ArgumentParser(prog="quadtrail", description=__doc__)
    parser.add_argument(
        "settings",
        type=Path,
        help="JSON file that names the exports and the output folder",
    )
    parser.add_argument(
        "--reports",
        nargs="*",
        choices=REPORT_INPUTS,
        help="give none to write only the timeline",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep outputs that are complete for the same inputs",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quadtrail").setLevel(logging.INFO)
    overrides = {} if args.reports is None else {"reports": args.reports}
    try:
        settings = RunSettings.from_json(
            args.settings.read_text(encoding="utf-8"), **overrides
        )
        run = ReportRun(build_session(), settings)
        written = run.execute(args.resume)
    except (SettingsError, BrokenExport, FileNotFoundError, FileExistsError) as error:
        sys.exit(f"quadtrail: {error}")
    for name, output in run.outputs.items():
        if output.current().number:
            print(name, "written" if name in written else "kept", output.path, sep="\t")


if __name__ == "__main__":
    main()
