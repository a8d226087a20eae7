"""Command-line interface for the corpus jobs: ``python -m dockmart.llm JOB SOURCE``."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from dockmart.cli import build_job_parser, run_command
from dockmart.llm.jobs import JOBS

# Maps each job keyword argument to its value parser and help text.
OPTIONS = {
    "target": (str, "a new folder for the token store"),
    "tokenizers": (
        str,
        "the folder of the tokenizer files, unless TOKENIZER_DIR names it",
    ),
    "key": (
        lambda path: Path(path).read_text(encoding="utf-8").strip(),
        "a file that holds the secret key",
    ),
    "threshold": (float, "the least score of a document that is predicted to be good"),
    "index": (str, "the folder of a digest index of earlier documents"),
    "shards": (int, "the number of shards"),
    "seed": (int, "the seed of the shuffle"),
    "similarity": (float, "the least edit similarity of near copies"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse and run the job in ``argv``, which defaults to the process arguments."""
    parser, _ = build_job_parser(
        "dockmart.llm", "Prepare training data for language models.", JOBS, OPTIONS
    )
    run_command(parser.parse_args(argv))


if __name__ == "__main__":
    main()
