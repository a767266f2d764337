"""Document quality rules based on token statistics from a public vocabulary.

Prose has a stable number of tokens per word and per character, rarely needs byte fallback, and uses many
distinct tokens. All-caps text, symbol spam, tables, encoded blobs and broken encodings do not. Typical values
vary by language and script, so each text is compared with the corpus medians for its own language and script.
Duplicates and near-duplicates count once toward the medians, so heavy duplication cannot skew the baseline.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.llm.batches import map_batches, materialize_low_resource
from offerline.llm.documents import (
    KEY_FIELD,
    document_key,
    with_document_key,
    factorize_words,
    sanitize_text,
)
from offerline.llm.vocabulary import (
    DEFAULT_SENTENCEPIECE_FILE,
    read_ranks,
    build_text_encoder,
    resolve_vocabulary_path,
)
from offerline.operators.joins import lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Thai",
    "Hangul",
    "Hiragana",
    "Katakana",
    "Han",
)

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRIC_COLUMNS = (
    "chars_per_token",
    "tokens_per_word",
    "fallback_share",
    "evenness",
    "top_share",
)
_WHITESPACE = " \t\n\v\f\r"
# Each distinct word is tokenised once per batch, so larger batches save work.
_METRICS_BATCH_BYTES = 6 * 2**20
# The entropy of prose plateaus at about this many tokens.
_SATURATING_TOKENS = 256
# Smoothing weight, in documents, for shrinking a language's medians toward those of its script.
_MIN_SCRIPT_DOCUMENTS = 5
# Powers of a large odd number, used for a polynomial rolling hash over 12-token windows.
_ROLLING_HASH_POWERS = np.cumprod(np.full(12, 0x9E3779B97F4A7C15, np.uint64))

# A function mapping each word to its token ids, and a mask of the ids that are partial characters (byte fallback).
Tokeniser = tuple[Callable[[list[str]], list[list[int]]], np.ndarray]


@dataclass(frozen=True)
class QualityThresholds:
    """Limits on how far a text may deviate from the medians for its language and script."""

    # Multiples of the median.
    min_chars_per_token: float = 0.75
    max_chars_per_token: float = 2.5
    max_tokens_per_word: float = 1.5
    min_evenness: float = 0.88
    # Offsets added to the median, which may be close to 0.
    max_extra_fallback: float = 0.15
    max_extra_top_share: float = 0.12


# These scripts do not separate words with spaces, so tokens per word is not meaningful for them.
UNSPACED_SCRIPT_THRESHOLDS = dict.fromkeys(
    ("Thai", "Hiragana", "Katakana", "Han"),
    QualityThresholds(max_tokens_per_word=math.inf),
)


def evaluate_quality(
    docs: DataFrame,
    vocabulary: str | None = None,
    overrides: Mapping[str, QualityThresholds] = UNSPACED_SCRIPT_THRESHOLDS,
    default: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute counts, token metrics and a pass/fail result for each row. ``docs`` must also have a ``lang`` column.

    ``vocabulary`` is a SentencePiece model or a ``.tiktoken`` file. ``overrides`` maps a language or script to its
    thresholds. Language takes precedence over script, and ``default`` applies when neither is listed.

    Counts: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line) and ``n_repeat_words`` (words in trigrams that occur more than once). A text that is too short or too
    repetitive is flagged as ``base_failed`` and excluded from the medians.

    Metrics: ``script``, ``n_tokens``, ``chars_per_token``, ``tokens_per_word``, ``fallback_share``,
    ``token_entropy`` (in bits), ``evenness`` (entropy normalized by the maximum for the text's length) and
    ``top_share`` (the share of the most frequent token, which detects tables).
    ``rejected_for`` lists the failed rules, and ``kept`` is true if there are none. A value at a threshold passes.

    Null text is treated as empty: its counts are 0, its metrics are null, and it fails. A null language is treated
    as its own language. Every row is evaluated, including duplicates, and empty input gives an empty result.
    Other columns are ignored.
    """
    metrics = materialize_low_resource(_compute_document_metrics(docs, vocabulary))
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    metrics = metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )
    with_baseline = lookup_join(
        metrics,
        _compute_baseline_metrics(metrics.filter("NOT base_failed")),
        ["script", "lang"],
        "left",
    )

    def ratio_to_baseline(name: str) -> Column:
        return F.try_divide(name, F.col("usual")[name])

    thresholds = _get_row_thresholds(overrides, default)
    rules = {
        "too_short": F.col("n_words") < MIN_WORDS,
        "repetitive": too_repetitive,
        "short_tokens": ratio_to_baseline("chars_per_token")
        < thresholds["min_chars_per_token"],
        "long_tokens": ratio_to_baseline("chars_per_token")
        > thresholds["max_chars_per_token"],
        "fragmented_words": ratio_to_baseline("tokens_per_word")
        > thresholds["max_tokens_per_word"],
        "low_entropy": ratio_to_baseline("evenness") < thresholds["min_evenness"],
        "dominant_token": F.col("top_share") - F.col("usual.top_share")
        > thresholds["max_extra_top_share"],
        "byte_fallback": F.col("fallback_share") - F.col("usual.fallback_share")
        > thresholds["max_extra_fallback"],
    }
    failed_rules = F.array_compact(
        F.array(*(F.when(rule, name) for name, rule in rules.items()))
    )
    result_cols = [
        (F.size(failed_rules) == 0).alias("kept"),
        failed_rules.alias("rejected_for"),
    ]
    detail_cols = [
        "lang",
        "script",
        "n_tokens",
        "token_entropy",
        *_METRIC_COLUMNS,
        "key",
    ]
    return with_baseline.select(
        "key.doc_id", *_COUNT_COLUMNS, "base_failed", *result_cols, *detail_cols
    )


def drop_rejected_documents(docs: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Drop the documents rejected by :func:`evaluate_quality`, preserving all columns."""
    return (
        with_document_key(docs, "lang")
        .join(quality_results.filter("NOT kept").select("key"), "key", "left_anti")
        .select("row.*")
    )


def _get_row_thresholds(
    overrides: Mapping[str, QualityThresholds], default: QualityThresholds
) -> Column:
    def to_struct(thresholds: QualityThresholds) -> Column:
        return F.struct(
            *(
                F.lit(float(limit)).alias(name)
                for name, limit in asdict(thresholds).items()
            )
        )

    override_exprs = (
        F.when(F.col(col_name) == name, to_struct(thresholds))
        for col_name in ("lang", "script")
        for name, thresholds in overrides.items()
    )
    return F.coalesce(*override_exprs, to_struct(default))


def _compute_baseline_metrics(metrics: DataFrame) -> DataFrame:
    """Compute smoothed medians per script and language, using one document per near-duplicate ``family``."""
    representative_metrics = (
        F.min_by(name, "key.content").alias(name) for name in _METRIC_COLUMNS
    )
    deduplicated = metrics.groupBy("script", "lang", "family").agg(
        *representative_metrics
    )
    # An exact median stores a count per distinct value, so round to keep the cardinality low.
    medians = F.struct(
        *(
            F.median(F.round(F.least(name, F.lit(1000)), 2)).alias(name)
            for name in _METRIC_COLUMNS
        )
    )
    by_language = deduplicated.groupBy("script", "lang").agg(
        medians.alias("own"), F.count("*").alias("documents")
    )
    by_script = deduplicated.groupBy("script").agg(medians.alias("wider"))
    lang_weight = F.col("documents") / (F.col("documents") + _MIN_SCRIPT_DOCUMENTS)
    baseline_cols = (
        (
            lang_weight * F.col("own")[name] + (1 - lang_weight) * F.col("wider")[name]
        ).alias(name)
        for name in _METRIC_COLUMNS
    )
    joined = by_language.join(F.broadcast(by_script), "script")
    return materialize_low_resource(
        joined.select("script", "lang", F.struct(*baseline_cols).alias("usual"))
    )


def _compute_document_metrics(docs: DataFrame, vocabulary: str | None) -> DataFrame:
    path = resolve_vocabulary_path(vocabulary, DEFAULT_SENTENCEPIECE_FILE)
    model = read_ranks(str(path)) if path.suffix == ".tiktoken" else path.read_bytes()
    script_table = _build_script_table()

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokeniser = (
            _build_tiktoken_tokeniser(model)
            if isinstance(model, dict)
            else _build_sentencepiece_tokeniser(model)
        )
        for batch in batches:
            rows = list(_compute_text_metrics(batch["text"], tokeniser, script_table))
            columns = {name: [row[name] for row in rows] for name in rows[0]}
            yield {"key": batch["key"], "lang": batch["lang"], **columns}

    count_fields = (
        f"{name} bigint" for name in (*_COUNT_COLUMNS, "n_tokens", "family")
    )
    metric_fields = (f"{name} double" for name in (*_METRIC_COLUMNS, "token_entropy"))
    schema = ", ".join(
        [KEY_FIELD, "lang string", "script string", *count_fields, *metric_fields]
    )
    input_df = docs.select(
        document_key("lang"), F.col("lang").cast("string"), sanitize_text()
    )
    return map_batches(input_df, transform, schema, _METRICS_BATCH_BYTES)


def _compute_text_metrics(
    texts: pa.Array, tokeniser: Tokeniser, script_table: np.ndarray
) -> Iterator[dict]:
    tokenise, is_fallback = tokeniser
    distinct_words, encoded_texts = factorize_words(texts)
    token_chunks = (
        tokenise(distinct_words[start : start + 4096])
        for start in range(0, len(distinct_words), 4096)
    )
    tokens_by_word = pa.array(chain.from_iterable(token_chunks), pa.list_(pa.int32()))
    for text, word_ids in zip(texts.to_pylist(), encoded_texts, strict=True):
        lines = [line for line in text.split("\n") if line.strip(_WHITESPACE)]
        word_chars = len(text) - sum(map(text.count, _WHITESPACE))
        script_counts = np.bincount(
            script_table[np.frombuffer(text.encode("utf-32-le"), np.uint32)],
            minlength=2,
        )[1:]
        tokens = tokens_by_word.take(word_ids).values.to_numpy()
        yield {
            "n_words": len(word_ids),
            "word_chars": word_chars,
            "n_symbols": sum(map(text.count, SYMBOLS)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": _count_repeated_words(word_ids, len(distinct_words)),
            "script": ("Other", *SCRIPTS)[script_counts.argmax()],
            "family": _compute_minhash(tokens),
            **_compute_token_metrics(tokens, is_fallback, len(word_ids), word_chars),
        }


def _compute_minhash(tokens: np.ndarray) -> int:
    """Return the MinHash of the token windows. Two texts match with probability equal to their Jaccard similarity."""
    if not len(tokens):
        return 0
    return int(
        np.convolve(tokens.astype(np.uint64), _ROLLING_HASH_POWERS, "valid")
        .view(np.int64)
        .min()
    )


def _count_repeated_words(word_ids: np.ndarray, n_distinct: int) -> int:
    """Count the words covered by a trigram that occurs more than once in the text."""
    if len(word_ids) < 4:
        return 0
    bigram_ids = np.unique(
        word_ids[:-2].astype(np.int64) * n_distinct + word_ids[1:-1],
        return_inverse=True,
    )[1]
    _, trigram_ids, counts = np.unique(
        bigram_ids * n_distinct + word_ids[2:], return_inverse=True, return_counts=True
    )
    return int(np.count_nonzero(np.convolve(counts[trigram_ids] > 1, np.ones(3))))


def _compute_token_metrics(
    tokens: np.ndarray, is_fallback: np.ndarray, n_words: int, word_chars: int
) -> dict:
    if not len(tokens):
        return {"n_tokens": 0, **dict.fromkeys((*_METRIC_COLUMNS, "token_entropy"))}
    frequencies = np.unique(tokens, return_counts=True)[1] / len(tokens)
    entropy = float(frequencies @ np.log2(1 / frequencies))
    return {
        "n_tokens": len(tokens),
        "chars_per_token": word_chars / len(tokens),
        "tokens_per_word": len(tokens) / n_words,
        "fallback_share": np.count_nonzero(is_fallback[tokens]) / len(tokens),
        "token_entropy": entropy,
        "top_share": float(frequencies.max()),
        "evenness": entropy / math.log2(min(max(len(tokens), 2), _SATURATING_TOKENS)),
    }


def _build_sentencepiece_tokeniser(model: bytes) -> Tokeniser:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    is_fallback = np.array(
        [
            processor.is_byte(token) or processor.is_unknown(token)
            for token in range(len(processor))
        ]
    )
    return lambda words: processor.encode(words, num_threads=1), is_fallback


def _build_tiktoken_tokeniser(ranks: dict[bytes, int]) -> Tokeniser:
    encoder = build_text_encoder(ranks)
    is_fallback = np.zeros(encoder.n_vocab, bool)
    is_fallback[
        [
            rank
            for token, rank in ranks.items()
            if token.decode(errors="ignore").encode() != token
        ]
    ] = True
    return (
        lambda words: [encoder.encode_ordinary(f" {word}") for word in words],
        is_fallback,
    )


def _build_script_table() -> np.ndarray:
    """Map each code point to a script id: 0 for non-letters, 1 for unlisted scripts, and 2 onward for ``SCRIPTS``."""
    characters = "".join(map(chr, range(0x110000)))
    table = np.zeros(len(characters), np.uint8)
    for script_id, pattern in enumerate(
        (r"\p{L}", *(rf"[\p{{L}}&&\p{{{name}}}]" for name in SCRIPTS)), 1
    ):
        for match in regex.finditer(f"(?V1){pattern}+", characters):
            table[match.start() : match.end()] = script_id
    return table
