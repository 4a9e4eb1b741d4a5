"""Prepare a corpus step by step. Each command reads a Parquet table and writes a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlake.llm.documents import filter_kept_documents
from roadlake.llm.exact_dedup import Deduplicator, exact_duplicates
from roadlake.llm.language_id import LanguageModel, learn_languages
from roadlake.llm.lm_scoring import score_texts
from roadlake.llm.mixing import draw_mix, named_weights
from roadlake.llm.quality import QualityModel, learn_quality, score_quality
from roadlake.llm.simhash import near_duplicates
from roadlake.llm.token_counts import count_tokens, read_vocabulary
from roadlake.llm.token_shards import write_token_shards
from roadlake.llm.tokenizing import Encoding
from roadlake.llm.vector_search import quantize, top_inner_products
from roadlake.session import build_session

# A command returns the rows to write, or None if it has written its output itself.
Command = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = _build_parser().parse_args(argv)
    result = args.command(build_session().read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)


def _learn_languages(docs: DataFrame, args: Namespace) -> None:
    """Save a language model, learnt from the documents that have a `lang`."""
    learn_languages(docs, args.docs_per_language).save(docs.sparkSession, args.output)


def _keep_languages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents whose language is clear and, if some are named, is one of those."""
    guess = LanguageModel.load(docs.sparkSession, args.model).predict(
        "text", args.min_margin
    )
    is_clear = ~guess["rejected"]
    return docs.filter(
        is_clear & guess["lang_pred"].isin(args.only) if args.only else is_clear
    )


def _drop_copies(docs: DataFrame, _: Namespace) -> DataFrame:
    """Keep one of each group of texts that differ at most in white space."""
    return filter_kept_documents(docs, exact_duplicates(docs))


def _follow_copies(docs: DataFrame, args: Namespace) -> None:
    """Judge the input's new files against all earlier ones, and append to the table `verdicts` in the output."""
    Deduplicator(
        docs.sparkSession, args.input, args.output, docs.select("doc_id", "text").schema
    ).run(args.every)


def _drop_near_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one of each group of documents whose SimHash fingerprints are linked."""
    return filter_kept_documents(
        docs,
        near_duplicates(docs, args.shingle_words, args.max_distance, args.key_blocks),
    )


def _learn_quality(docs: DataFrame, args: Namespace) -> None:
    """Save a quality model, learnt from labelled documents."""
    learn_quality(docs, docs.sparkSession.read.parquet(args.labels)).save(
        docs.sparkSession, args.output
    )


def _score_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Give each document's quality, from 0 to 1."""
    return score_quality(docs, QualityModel.load(docs.sparkSession, args.model))


def _score_likelihood(docs: DataFrame, args: Namespace) -> DataFrame:
    """Give each document's log10 probability under an n-gram model of the corpus."""
    return score_texts(docs, expr(args.learn_where), args.order)


def _count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Count each document's greedy word pieces."""
    return count_tokens(docs, read_vocabulary(args.vocabulary))


def _mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Repeat and sample documents so that each `source` comes near its weight."""
    return draw_mix(
        docs,
        named_weights(dict(args.weights)),
        args.volume,
        args.max_copies,
        seed=args.seed,
    ).documents()


def _shard(docs: DataFrame, args: Namespace) -> None:
    """Tokenize and pack the documents into binary shards, with a manifest."""
    encoding = Encoding(args.tokenizer, args.end_id, f"<u{args.id_bytes}")
    write_token_shards(docs, args.output, encoding, args.length, pad_id=args.end_id)


def _search(candidates: DataFrame, args: Namespace) -> DataFrame:
    """Find each query's highest inner products with rows of another id. Both tables have `vec_id` and `embedding`."""
    vector = quantize("embedding", args.scale).alias("vector")
    queries = candidates.sparkSession.read.parquet(args.queries)
    return top_inner_products(
        queries.select("vec_id", vector), candidates.select("vec_id", vector), args.k
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="roadlake.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> Callable[..., object]:
        name = command.__name__.lstrip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        sub.add_argument("input")
        sub.add_argument("output")
        return sub.add_argument

    add(_learn_languages)("--docs-per-language", type=int, default=1000)
    option = add(_keep_languages)
    option("--model", required=True, help="the output of learn-languages")
    option("--only", nargs="+", metavar="LANG")
    option(
        "--min-margin",
        type=float,
        default=0.02,
        help="the share of bytes that the best language must save",
    )

    add(_drop_copies)
    add(_follow_copies)(
        "--every",
        help='keep running at an interval such as "10 minutes"; by default, catch up',
    )
    option = add(_drop_near_copies)
    option("--shingle-words", type=int, default=3)
    option("--max-distance", type=int, default=3, help="in bits")
    option(
        "--key-blocks",
        type=int,
        default=2,
        help="more give emptier buckets; the result is the same",
    )

    add(_learn_quality)(
        "--labels", required=True, help="a table of doc_id and label, 0 or 1"
    )
    add(_score_quality)("--model", required=True, help="the output of learn-quality")
    option = add(_score_likelihood)
    option(
        "--learn-where",
        default="true",
        metavar="SQL",
        help="the documents to learn from; by default all",
    )
    option("--order", type=int, default=2, help="the length of the longest n-grams")
    add(_count_tokens)(
        "--vocabulary",
        required=True,
        help="a file with a piece per line, or a SentencePiece model",
    )

    option = add(_mix)
    option(
        "--weights",
        type=_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
        help="others weigh 0",
    )
    option(
        "--volume",
        type=float,
        default=1.0,
        help="the words of the mix, as a multiple of the input's",
    )
    option("--max-copies", type=int, default=2)
    option("--seed", type=int, default=0)

    option = add(_shard)
    option("--tokenizer", required=True, help="a tokenizers JSON file")
    option(
        "--end-id",
        type=int,
        required=True,
        help="the id that ends a document and pads a sequence",
    )
    option("--length", type=int, default=2048)
    option("--id-bytes", type=int, choices=(2, 4), default=4)

    option = add(_search)
    option("--queries", required=True)
    option("-k", type=int, default=10)
    option(
        "--scale",
        type=int,
        default=1024,
        help="components are multiplied by this and rounded down",
    )
    return parser


def _weight(text: str) -> tuple[str, float]:
    source, equals, weight = text.rpartition("=")
    if not equals:
        raise ArgumentTypeError(f"expected SOURCE=WEIGHT, not {text!r}")
    return source, float(weight)
