"""One command per corpus operator. Each reads a Parquet table and writes a new Parquet folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from monthloom.llm import (
    block_search,
    bpe,
    chat,
    exact_dedup,
    mixing,
    pii,
    quality,
    queries,
    sharding,
    simhash,
    wordpiece,
)
from monthloom.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. It fails rather than replace an output that exists."""
    args = _build_parser().parse_args(argv)
    args.run((spark or build_session()).read.parquet(args.input), args)


def drop_low_quality(docs: DataFrame, args: Namespace) -> None:
    """Keep the documents that resemble those labelled with quality 1."""
    labels = docs.sparkSession.read.parquet(args.labels).selectExpr(
        "doc_id", "quality AS label"
    )
    model = quality.fit(docs, labels)
    quality.filter_by_quality(docs, model, args.threshold).write.parquet(args.output)


def drop_copies(docs: DataFrame, args: Namespace) -> None:
    """Keep one of the documents that are equal but for white space."""
    exact_dedup.drop_exact_duplicates(docs).write.parquet(args.output)


def drop_near_copies(docs: DataFrame, args: Namespace) -> None:
    """Keep one of the documents that close SimHash fingerprints link."""
    simhash.drop_near_duplicates(
        docs, args.shingle_words, args.max_distance
    ).write.parquet(args.output)


def pseudonymize(docs: DataFrame, args: Namespace) -> None:
    """Replace personal data by surrogates under a secret key."""
    pii.pseudonymize(docs, args.key_file.read_text().strip()).write.parquet(args.output)


def mix(docs: DataFrame, args: Namespace) -> None:
    """Mix sources by weight into shuffled shards; a source without a weight is left out."""
    settings = mixing.MixSettings(
        volume=args.volume, max_epochs=args.max_epochs, seed=args.seed
    )
    drawn = mixing.mix_sources(docs, dict(args.weights), settings).arrange(docs)
    drawn.write.partitionBy("shard").parquet(args.output)


def shard(docs: DataFrame, args: Namespace) -> None:
    """Cut documents into shards of nearly equal bytes."""
    sharding.write_shards(docs, args.output, args.shards)


def count_tokens(docs: DataFrame, args: Namespace) -> None:
    """Count each document's words and greedy word pieces."""
    if args.vocabulary.suffix == ".tiktoken":
        counter = wordpiece.PieceCounter.from_ranks(args.vocabulary)
    else:
        counter = wordpiece.PieceCounter.from_piece_list(args.vocabulary)
    counted = wordpiece.count_tokens(docs, counter)
    counted.select("doc_id", *wordpiece.COUNT_COLUMNS).write.parquet(args.output)


def encode(docs: DataFrame, args: Namespace) -> None:
    """Replace each text by its byte-level BPE ids."""
    bpe.encode(docs, bpe.Codec.from_file(args.vocabulary)).drop("text").write.parquet(
        args.output
    )


def decode(encoded: DataFrame, args: Namespace) -> None:
    """Replace byte-level BPE ids by the bytes they stand for."""
    decoded = bpe.decode(encoded, bpe.Codec.from_file(args.vocabulary))
    decoded.drop("token_ids").write.parquet(args.output)


def search(embeddings: DataFrame, args: Namespace) -> None:
    """Find each query's highest inner products among the embeddings with another id."""
    index = block_search.build_index(block_search.quantize(embeddings, args.scale))
    asked = block_search.quantize(
        embeddings.sparkSession.read.parquet(args.queries), args.scale
    )
    block_search.search(index, asked, args.top).write.parquet(args.output)


def format_chats(turns: DataFrame, args: Namespace) -> None:
    """Format conversations as parts whose segments carry loss flags."""
    chat.format_parts(turns).write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("monthloom.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable[[DataFrame, Namespace], None], **defaults: float
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        command.add_argument("input", help="a Parquet file or folder")
        command.add_argument("output", help="a folder that doesn't exist yet")
        for setting, value in defaults.items():
            option = f"--{setting.replace('_', '-')}"
            command.add_argument(
                option, type=type(value), default=value, help=f"default: {value}"
            )
        return command

    add(drop_low_quality, threshold=queries.QUALITY_THRESHOLD).add_argument(
        "--labels", required=True, help="a Parquet table of doc_id and quality"
    )
    add(drop_copies)
    add(
        drop_near_copies,
        shingle_words=queries.SHINGLE_WORDS,
        max_distance=queries.MAX_BIT_DISTANCE,
    )
    add(pseudonymize).add_argument("--key-file", type=Path, required=True)
    add(mix, volume=1.0, max_epochs=1, seed=0).add_argument(
        "--weights",
        type=_weighted_source,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    add(shard, shards=queries.NUM_SHARDS)
    for run in (count_tokens, encode, decode):
        add(run).add_argument("--vocabulary", type=Path, required=True)
    add(search, top=5, scale=256).add_argument(
        "--queries", required=True, help="a Parquet table of vec_id and embedding"
    )
    add(format_chats)
    return parser


def _weighted_source(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)
