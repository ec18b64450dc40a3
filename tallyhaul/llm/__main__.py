"""Run a corpus job on the tables in a directory and write the result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tallyhaul.llm import jobs
from tallyhaul.session import build_session
from tallyhaul.sources.folders import Folder

JOBS = (
    jobs.url_verdicts,
    jobs.archive_pages,
    jobs.document_languages,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.nearest_neighbours,
    jobs.formatted_turns,
    jobs.token_digests,
    jobs.packed_documents,
    jobs.document_shards,
)

_SETTINGS = {
    "tokenizer": (
        str,
        f"a tokenizer.json file, if not $TOKENIZER_DIR/{jobs.TOKENIZER_FILE}",
    ),
    "shards": (int, "how many shards to fill"),
    "query_every": (int, "search for each vector whose id is a multiple of this"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and write its result to `<output>/<command>`, which must not exist yet."""
    parser = ArgumentParser(prog="python -m tallyhaul.llm", description=__doc__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--master", help="where to run, if not started by spark-submit"
        )
        subparser.add_argument("--source", required=True, help="holds <table>.parquet")
        subparser.add_argument(
            "--output", required=True, help="the folder for the results"
        )
        for name, default in (job.__kwdefaults__ or {}).items():
            (arg_type, help_text), flag = _SETTINGS[name], f"--{name.replace('_', '-')}"
            subparser.add_argument(flag, type=arg_type, default=default, help=help_text)

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    params = inspect.signature(args.job).parameters
    result_df = args.job(
        spark, **{name: getattr(args, name) for name in params if name in args}
    )
    result_df.write.parquet((Folder(spark, args.output) / args.job.__name__).path)


if __name__ == "__main__":
    main()
