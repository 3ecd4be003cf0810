"""Detect and redact credentials using a trigram inverted index.

Each rule's regex is compiled to a Boolean trigram query. The index is partitioned by document: each segment of
texts has its own posting lists, so list size is independent of corpus size and common trigrams cause no hot keys.
The regex runs only on the candidates that the query returns. A rule with no required trigrams scans every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.arrays import (
    ddl_to_arrow_schema,
    split_batches,
    map_batches,
    make_text_udf,
)
from tickpulse.llm.corpus import (
    broadcast_if_small,
    repartition_if_small,
    read_documents,
    text_or_empty,
)
from tickpulse.llm.spans import extract_gaps, merge_spans
from tickpulse.llm.trigrams import build_inverted_index, build_trigram_query
from tickpulse.workspace import materialize_to_parquet

SEGMENT_BYTES = 2 << 20


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting one kind of secret.

    Each leftmost, non-overlapping match is a secret if its capture ``group`` has at least ``min_length`` characters.
    The reported span covers that group, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


# Password and key assignments, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus the published formats of common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: *bearer +([\w.~+/-]{16,}=*)", 1),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]{3,})@", 1),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
)

# Reported spans include an assignment's variable name, whereas redaction masks only the value.
REPORT_RULES = tuple(
    replace(rule, whole_match=True) if rule in BASE_RULES else rule for rule in RULES
)

_SECRETS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def _scan_for_secrets(text: Column, rules: Sequence[Rule]) -> Column:
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))

    def scan_segment(texts: pa.Array) -> list[list[tuple]]:
        trigram_mask = np.zeros(1 << 24, bool)
        trigram_mask[query_trigrams] = True
        trigrams, offsets, row_ids = build_inverted_index(texts, trigram_mask)
        postings = {
            gram: row_ids[offsets[i] : offsets[i + 1]]
            for i, gram in enumerate(trigrams.tolist())
        }
        strings = texts.to_pylist()
        secrets_by_row = [[] for _ in strings]
        for rule, query in zip(rules, queries, strict=True):
            for row_id in (
                query.candidates(postings) if query.terms else range(len(strings))
            ):
                secrets_by_row[row_id].extend(
                    (rule.kind, *span) for span in rule.spans(strings[row_id])
                )
        return [
            sorted(secrets, key=lambda secret: secret[1]) for secrets in secrets_by_row
        ]

    return make_text_udf(scan_segment, _SECRETS_TYPE, SEGMENT_BYTES)(text)


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with the kind, start and exclusive end (in code points) of each secret in ``text``.

    Each task indexes its own segments on only the trigrams that the rules query, so the scan needs no shuffle.
    Secrets are sorted by start, then by rule order; matches from different rules may overlap. Null or empty text
    yields no secrets, and long text is not truncated. All rows, including duplicates, and all columns are preserved,
    except that an existing ``secrets`` column is overwritten. Empty input produces empty output.
    """
    return repartition_if_small(documents).withColumn(
        "secrets", _scan_for_secrets(text_or_empty(), rules)
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "<redacted>"
) -> DataFrame:
    """Replace each merged span of secrets in ``text`` with ``mask``. Null text stays null."""
    secret_spans = merge_spans(_scan_for_secrets(text_or_empty(), rules))
    gaps = extract_gaps(secret_spans, F.col("text"))
    return repartition_if_small(documents).withColumn(
        "text", F.when(F.col("text").isNotNull(), F.array_join(gaps, mask))
    )


def _posting_id() -> Column:
    return F.xxhash64("doc_id", "text")


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Build a full trigram index with one ``postings`` list per ``segment`` and ``trigram``.

    Persist it so that ``find_indexed_secrets`` can apply new rules without reindexing the texts.
    """
    schema_ddl = "segment long, trigram int, postings array<long>"
    schema = ddl_to_arrow_schema(schema_ddl)

    def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in split_batches(batches, SEGMENT_BYTES):
            trigrams, offsets, row_ids = build_inverted_index(segment["text"])
            segment_id = (
                xxhash.xxh3_64_intdigest(segment["posting"].to_numpy().tobytes()) >> 1
            )
            postings = pa.ListArray.from_arrays(
                offsets, segment["posting"].take(row_ids)
            )
            yield pa.record_batch(
                [np.full(len(trigrams), segment_id), trigrams, postings], schema=schema
            )

    texts = documents.select(
        _posting_id().alias("posting"), text_or_empty().alias("text")
    )
    return map_batches(texts, index_segments, schema_ddl)


def find_indexed_secrets(
    documents: DataFrame, index: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the rows of ``find_secrets`` that contain secrets, using a prebuilt index to prune candidates.

    ``index`` must come from ``build_trigram_index`` on the same documents. Only the posting lists that the rules
    query are read.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]

    def search_segment(segment: pa.Table) -> pa.Table:
        postings = {
            gram.as_py(): np.unique(ids.values)
            for gram, ids in zip(segment["trigram"], segment["postings"])
        }
        return pa.table(
            {
                "candidate": pc.unique(
                    np.concatenate([query.candidates(postings) for query in queries])
                )
            }
        )

    if queries and all(query.terms for query in queries):
        is_queried = F.col("trigram").isin(
            set().union(*(query.trigrams() for query in queries))
        )
        candidates = materialize_to_parquet(
            index.filter(is_queried)
            .groupBy("segment")
            .applyInArrow(search_segment, "candidate long")
        )
        documents = documents.join(
            broadcast_if_small(candidates),
            _posting_id() == candidates["candidate"],
            "left_semi",
        )
    return find_secrets(documents, rules).filter(F.size("secrets") > 0)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per base rule, a SHA-256 of the base rule spans, and all secret spans.

    An assignment's span runs from the start of the variable name to the end of the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, data_dir), REPORT_RULES).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
