"""Run one corpus operator with its production settings over a folder of tables, and write the result as Parquet."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from nichegrid import storage
from nichegrid.errors import NicheGridError
from nichegrid.llm import queries
from nichegrid.session import build_session, scratch_scope

QUERIES = (
    queries.pack_sequences,
    queries.toxicity_scores,
    queries.nearest_neighbours,
    queries.quality_verdicts,
    queries.masked_likelihood,
    queries.duplicate_groups,
    queries.importance_sample,
    queries.url_verdicts,
    queries.source_mixture,
    queries.secret_spans,
    queries.token_alignment,
    queries.deduplicated_lines,
    queries.benchmark_search,
)


def main(argv: Sequence[str] | None = None) -> int:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="nichegrid.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--input", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output",
        required=True,
        help="folder in which the result is kept under the query's name",
    )
    args = parser.parse_args(argv)
    try:
        spark = build_session()
        with scratch_scope(spark), storage.replacing(
            spark, f"{args.output}/{args.query}"
        ) as staging_path:
            queries_by_name[args.query](spark, args.input).write.parquet(
                staging_path, compression="zstd"
            )
    except NicheGridError as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
