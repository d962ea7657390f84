"""CLI entry point: run a corpus query on a directory of tables and write the result."""

import argparse
from collections.abc import Sequence

from ticketloom.llm import queries
from ticketloom.session import build_session
from ticketloom.sources.tables import overwrite_table, table_path

QUERIES = {
    query.__name__: query
    for query in (
        queries.toxicity,
        queries.url_verdicts,
        queries.line_dedup,
        queries.substring_dedup,
        queries.jaccard_groups,
        queries.embedding_dedup,
        queries.decontamination,
        queries.token_counts,
        queries.bpe_round_trip,
        queries.training_order,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in `argv`, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="ticketloom.llm", description="Training-data operators."
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--tables", required=True, help="folder with documents.parquet and others"
    )
    parser.add_argument("--output", required=True, help="folder to store the result in")
    args = parser.parse_args(argv)
    query = QUERIES[args.name]
    spark = build_session(f"ticketloom {args.name}")
    options = (
        {"shards": f"{args.output}/shards"} if query is queries.training_order else {}
    )
    overwrite_table(
        query(spark, args.tables, **options), table_path(args.output, args.name)
    ).show()


if __name__ == "__main__":
    main()
