"""Apply one corpus operator to a Parquet table, and write its result as a new one."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from adloom.llm import (
    fingerprints,
    mixing,
    packing,
    passages,
    personal_data,
    quality,
    secret_scan,
)
from adloom.llm.runtime import repartition_if_small
from adloom.llm.simhash_dedup import drop_near_duplicates
from adloom.llm.texts import sanitise_text
from adloom.llm.tokenizing import count_tokens
from adloom.llm.wrappers import extract_main_text
from adloom.operators.joins import lookup_join
from adloom.scratch import materialise, scratch_scope
from adloom.session import build_session


def extract(pages: DataFrame) -> DataFrame:
    """Extract the main article text from web pages."""
    return extract_main_text(pages)


def filter_quality(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Drop short and repetitive documents."""
    return quality.drop_low_quality(documents, min_words=min_words)


def dedup_documents(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(documents, shingle_words, max_distance)


def dedup_passages(
    documents: DataFrame, min_words: int = 50, similarity: float = 0.8
) -> DataFrame:
    """Remove passages that are near duplicates of a passage in an earlier document."""
    config = passages.Likeness(min_words=min_words, similarity=similarity)
    return passages.remove_passages(
        documents, passages.find_repeated_passages(documents, config)
    )


def sanitise(documents: DataFrame, strictness: float = 1.25) -> DataFrame:
    """Redact personal data (PII) and the terms that disclose it."""
    return personal_data.sanitise(documents, strictness=strictness)


def redact_secrets(documents: DataFrame, ranks: str) -> DataFrame:
    """Redact credentials, and random-looking keys detected using a .tiktoken ranks file."""
    return secret_scan.redact_secrets(documents, ranks)


def fingerprint(documents: DataFrame, radius: int = 6) -> DataFrame:
    """Compute each document's fingerprint and count its neighbours within a Hamming radius."""
    fingerprint_column = fingerprints.fingerprint(sanitise_text()).alias("fingerprint")
    fingerprints_df = materialise(documents.select("doc_id", fingerprint_column))
    return lookup_join(
        fingerprints_df,
        fingerprints.count_neighbours(fingerprints_df, radius),
        ["fingerprint"],
    )


def count(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Add byte and token counts to each document."""
    return count_tokens(documents, tokenizer)


def mix(
    documents: DataFrame,
    weights: dict,
    other_weight: float = 0.0,
    budget_share: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Resample sources to match weights given as JSON, such as {"books": 3, "web": 1}."""
    weighting = mixing.named_weights(weights, other_weight)
    return mixing.mix_documents(
        documents, weighting, budget_share=budget_share, max_epochs=max_epochs
    )


def pack(
    documents: DataFrame, tokenizer: str, end_id: int, max_tokens: int = 4096
) -> DataFrame:
    """Pack the documents into training sequences of token ids."""
    return packing.build_sequences(
        documents, tokenizer, end_id, packing.BestFit(max_tokens)
    )


COMMANDS = (
    extract,
    filter_quality,
    dedup_documents,
    dedup_passages,
    sanitise,
    redact_secrets,
    fingerprint,
    count,
    mix,
    pack,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI and clean up intermediate files. Fails if the output path already exists."""
    options = vars(_build_parser().parse_args(argv))
    command, input_path, output_path = map(options.pop, ("command", "input", "output"))
    with scratch_scope():
        command(
            repartition_if_small(build_session().read.parquet(input_path)), **options
        ).write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m adloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler in COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument("input", help="the table to read")
        subparser.add_argument("output", help="a new place for the result")
        _, *params = inspect.signature(handler).parameters.values()
        for param in params:
            required = param.default is param.empty
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                type=json.loads if param.annotation is dict else param.annotation,
                required=required,
                default=param.default,
                help=None if required else "default: %(default)s",
            )
    return parser
