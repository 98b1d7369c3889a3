"""PII detection and redaction using validated regex patterns and a skip-chain conditional random field (CRF)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from quarterbook.llm.corpus import apply_text_udf
from quarterbook.llm.learning import SampleLimits, sample_documents
from quarterbook.llm.pii_examples import generate_examples
from quarterbook.llm.pii_patterns import Example
from quarterbook.llm.skip_chain import SkipChainCrf

DEFAULT_SAMPLE_LIMITS = SampleLimits(max_documents=2_000, max_bytes=6_000_000)
NUM_TRAINING_PASSAGES = 5_000


def train_pii_tagger(
    docs: DataFrame,
    annotated_examples: Sequence[Example] = (),
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    passages: int = NUM_TRAINING_PASSAGES,
) -> SkipChainCrf:
    """Train a tagger on passages from a bounded corpus sample (see `pii_examples`) and any annotated examples."""
    examples = [
        *generate_examples(sample_documents(docs, None, limits).texts, passages),
        *annotated_examples,
    ]
    Random(0).shuffle(examples)
    return SkipChainCrf().fit(examples)


def find_pii(docs: DataFrame, tagger: SkipChainCrf) -> DataFrame:
    """Add or replace the `spans` column, an array of detected PII as (kind, start, end, by_pattern) structs.

    Offsets are in code points and the end is exclusive. Each text is tagged in full and independently, without
    a shuffle, so ids may be null or duplicated. A null or empty text gives an empty array.
    """
    spans = apply_text_udf(
        tagger.spans,
        "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>",
    )
    return docs.withColumn("spans", spans)


def redact_pii(docs: DataFrame, tagger: SkipChainCrf) -> DataFrame:
    """Replace each span detected by `find_pii` with a placeholder for its entity type, such as [EMAIL].

    Overlapping spans are merged into one placeholder. Null texts and texts without spans are unchanged.
    All rows and columns are preserved, and `n_chars`, if present, is recomputed for redacted texts.
    """
    redacted_text = apply_text_udf(partial(_redact_texts, tagger), "string")
    columns = {"text": coalesce(redacted_text, "text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = coalesce(
            length(redacted_text).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumns(columns)


def _redact_texts(tagger: SkipChainCrf, texts: Sequence[str]) -> list[str | None]:
    redacted = []
    for text, spans in zip(texts, tagger.spans(texts)):
        segments, cursor = [], 0
        for entity_type, start, end, _ in spans:
            if start >= cursor:
                segments += [text[cursor:start], f"[{entity_type.upper()}]"]
            cursor = max(cursor, end)
        redacted.append("".join([*segments, text[cursor:]]) if spans else None)
    return redacted
