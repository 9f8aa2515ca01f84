"""Prepare a text corpus for training a language model. Each command reads one Parquet table."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartlens.llm.decontamination import drop_contaminated
from cartlens.llm.exact_dedup import drop_exact_duplicates
from cartlens.llm.html_extraction import extract_main_text
from cartlens.llm.language_id import (
    identify_languages,
    load_language_model,
    save_language_model,
    train_language_model,
)
from cartlens.llm.ngram_model import load_ngram_model, score_texts, train_ngram_model
from cartlens.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from cartlens.llm.simhash import drop_near_duplicates
from cartlens.llm.substring_dedup import remove_repeated_passages
from cartlens.llm.token_counts import count_prefix_tokens, truncate_texts
from cartlens.llm.token_files import write_token_files
from cartlens.session import build_session


def _extract(pages: DataFrame, args: argparse.Namespace) -> None:
    """Extract the main article text from web pages."""
    extract_main_text(pages).withColumnRenamed("page_id", "doc_id").write.parquet(
        args.output
    )


def _train_languages(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train a language identification model on rows with a lang label and save it as a single file."""
    save_language_model(docs.sparkSession, train_language_model(docs), args.output)


def _identify_languages(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write each document's predicted language and its probability."""
    identify_languages(
        docs, load_language_model(docs.sparkSession, args.model)
    ).write.parquet(args.output)


def _drop_copies(docs: DataFrame, args: argparse.Namespace) -> None:
    """Drop exact duplicates, keeping one document per distinct text."""
    drop_exact_duplicates(docs).write.parquet(args.output)


def _drop_near_copies(docs: DataFrame, args: argparse.Namespace) -> None:
    """Drop near duplicates, keeping one document per cluster of similar SimHash fingerprints."""
    drop_near_duplicates(docs, args.shingle_words, args.max_distance).write.parquet(
        args.output
    )


def _cut_repeats(docs: DataFrame, args: argparse.Namespace) -> None:
    """Remove passages that also occur earlier in the corpus."""
    remove_repeated_passages(docs, args.window).select(
        "doc_id", "text", "spans"
    ).write.parquet(args.output)


def _decontaminate(docs: DataFrame, args: argparse.Namespace) -> None:
    """Drop documents that contain a benchmark item."""
    drop_contaminated(
        docs, docs.sparkSession.read.parquet(args.benchmark)
    ).write.parquet(args.output)


def _train_ngrams(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train an n-gram model and save it to a directory."""
    train_ngram_model(docs, args.output, args.order)


def _score(docs: DataFrame, args: argparse.Namespace) -> None:
    """Compute each document's log probability and perplexity under an n-gram model."""
    score_texts(docs, load_ngram_model(docs.sparkSession, args.model)).write.parquet(
        args.output
    )


def _count_tokens(docs: DataFrame, args: argparse.Namespace) -> None:
    """Count each document's tokens and the characters that fit within each token budget."""
    count_prefix_tokens(
        docs, args.budgets, args.with_tables, args.vocabulary
    ).write.parquet(args.output)


def _truncate(docs: DataFrame, args: argparse.Namespace) -> None:
    """Truncate each text to the longest prefix that fits within the token budget."""
    truncate_texts(docs, args.budget, args.vocabulary).write.parquet(args.output)


def _write_tokens(docs: DataFrame, args: argparse.Namespace) -> None:
    """Tokenize all documents and write the token ids as binary shards."""
    write_token_files(docs, args.output, args.end_id, args.vocabulary)


def _pack(docs: DataFrame, args: argparse.Namespace) -> None:
    """Tokenize all documents and pack the token ids into training sequences."""
    pieces = tokenize_into_pieces(docs, args.length, args.end_id, args.vocabulary)
    assemble_sequences(pack_pieces(pieces, args.length).pieces).write.parquet(
        args.output
    )


def _int_option(help_text: str, default: int | None = None) -> dict[str, object]:
    if default is None:
        return {"type": int, "required": True, "help": help_text}
    return {
        "type": int,
        "default": default,
        "help": f"{help_text} (default: {default})",
    }


def _build_parser() -> argparse.ArgumentParser:
    model_args = {
        "--model": {"required": True, "help": "location of the trained model"}
    }
    vocabulary_args = {
        "--vocabulary": {
            "help": "tokenizer JSON file (default: the one in $TOKENIZER_DIR)"
        }
    }
    encoding_args = {
        "--end-id": _int_option("id that ends each document"),
        **vocabulary_args,
    }
    commands = {
        _extract: {},
        _train_languages: {},
        _identify_languages: model_args,
        _drop_copies: {},
        _drop_near_copies: {
            "--shingle-words": _int_option("words per shingle", 4),
            "--max-distance": _int_option("most differing bits of a link", 4),
        },
        _cut_repeats: {
            "--window": _int_option("least bytes of a repeated passage", 100)
        },
        _decontaminate: {
            "--benchmark": {"required": True, "help": "location of the benchmark items"}
        },
        _train_ngrams: {"--order": _int_option("words in the longest n-gram", 3)},
        _score: model_args,
        _count_tokens: {
            "--budgets": {
                "type": int,
                "nargs": "+",
                "default": (),
                "help": "numbers of tokens",
            },
            "--with-tables": {
                "action": "store_true",
                "help": "also store the count of every prefix",
            },
            **vocabulary_args,
        },
        _truncate: {
            "--budget": _int_option("most tokens of a text"),
            **vocabulary_args,
        },
        _write_tokens: encoding_args,
        _pack: {
            "--length": _int_option("most tokens of a sequence", 2048),
            **encoding_args,
        },
    }
    parser = argparse.ArgumentParser(prog="cartlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in commands.items():
        name = handler.__name__.lstrip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument("input", help="location of the table to read")
        subparser.add_argument("output", help="new location to write to")
        for flag, options in arguments.items():
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.handler(build_session().read.parquet(args.input), args)
