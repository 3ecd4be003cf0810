from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_fixture_rows,
    sorted_rows,
    generate_text,
)
from tests.support import fixture_data_dir, get_query_plan
from tickpulse.llm.__main__ import main
from tickpulse.llm.secret_scan import (
    RULES,
    Rule,
    find_indexed_secrets,
    find_secrets,
    redact_secrets,
    secret_report,
    build_trigram_index,
)
from tickpulse.llm.trigrams import build_inverted_index, trigram, build_trigram_query
from tickpulse.workspace import materialize_to_parquet

# All credentials in this file are fake test values.
HEX = "0123456789abcdef" * 2
TEXTS_WITH_SECRETS = [
    f'é😀 TOKEN = "{HEX}" and Api_Key:made-up-value',
    "password=short secret: token=longenough1",
    "AKIA" + "X" * 12 + " AKIA" + "X" * 11 + " akia" + "X" * 16,
    f"{HEX[:-1]} {HEX}0g{HEX}",
    "toKen=Kelvinsign toKen=notascii1 ſecret=notascii1",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "ghp_"
    + "x" * 36
    + " xoxb-"
    + "x" * 12
    + " sk_live_"
    + "x" * 16
    + " AIza"
    + "x" * 35,
    "db://someone:madeup@example.org Authorization: Bearer eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    generate_text("long", 400_000) + " passwd=at-the-very-end",
]
ROWS = [*enumerate(TEXTS_WITH_SECRETS), *EDGE_CASE_ROWS]


def reference_scan(text: str | None) -> list[tuple]:
    return sorted(
        ((rule.kind, *span) for rule in RULES for span in rule.spans(text or "")),
        key=lambda finding: finding[1],
    )


def reference_report(text: str | None) -> list[tuple]:
    pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    assignments = [
        ("assign", *match.span())
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= 8
    ]
    other_findings = [
        finding for finding in reference_scan(text) if finding[0] != "assign"
    ]
    return sorted(assignments + other_findings, key=lambda finding: finding[1])


def test_indexed_scan_matches_full_scan(spark):
    secrets_df = find_secrets(documents(spark, ROWS))
    actual = [
        (row.doc_id, [tuple(secret) for secret in row.secrets])
        for row in secrets_df.collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, reference_scan(text)) for doc_id, text in ROWS
    )
    assert {secret[0] for _, secrets in actual for secret in secrets} == {
        rule.kind for rule in RULES
    }
    assert dict(actual)[0] == [("assign", 12, 44), ("hex", 12, 44), ("assign", 58, 71)]
    assert dict(actual)[1] == [("assign", 23, 40)]
    assert dict(actual)[4] == []
    assert "Exchange" not in get_query_plan(secrets_df)


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{32,}", "ab.cd", "abc|d", "(abc)?", "(?:abc)*x", "[^a]bc", "(?!abc)d"],
)
def test_query_is_empty_when_pattern_has_no_required_trigram(pattern):
    assert not build_trigram_query(pattern).terms


def test_query_intersects_and_unions_posting_lists():
    query = build_trigram_query("AKIA.*(foo|ba[rz])")
    assert query.trigrams() == {
        trigram(gram) for gram in (b"aki", b"kia", b"foo", b"bar", b"baz")
    }
    assert candidates(
        "AKIA.*(foo|ba[rz])", ["akia", "Baz kia aki", "foo ak", "ia foo", "AKIAfoo"]
    ) == [1, 4]


def candidates(pattern: str, texts: list[str]) -> list[int]:
    query, (grams, offsets, row_indices) = build_trigram_query(
        pattern
    ), build_inverted_index(pa.array(texts, pa.string()))
    postings = {
        gram: row_indices[offsets[i] : offsets[i + 1]]
        for i, gram in enumerate(grams.tolist())
    }
    return (
        query.candidates(postings).tolist() if query.terms else list(range(len(texts)))
    )


PATTERN_TEMPLATES = [
    "{}{}",
    "(?:{}|{})",
    "(?:{})?{}",
    "(?:{})+{}",
    "{}(?:{}){{2,4}}",
    "({}){{4}}{}",
]
PATTERNS = st.recursive(
    st.sampled_from(["a", "ab", "Bca", "é", "[ab]", "[a-c]", "[^a]", ".", r"\d"]),
    lambda inner: st.builds(
        str.format, st.sampled_from(PATTERN_TEMPLATES), inner, inner
    ),
    max_leaves=6,
)


@settings(max_examples=200)
@given(PATTERNS, st.data())
def test_matching_text_is_always_a_candidate(pattern, data):
    text = data.draw(
        st.from_regex(re.compile(pattern, re.IGNORECASE), alphabet="abcABé1 ")
    )
    assert candidates(pattern, [text]) == [0]


def test_materialized_index_supports_new_rules(spark):
    corpus_df = documents(spark, ROWS[:8] + EDGE_CASE_ROWS)
    index_df = materialize_to_parquet(build_trigram_index(corpus_df))
    for rules in ([Rule("later", "(?i)same r.w|at all"), RULES[1]], RULES):
        expected = find_secrets(corpus_df, rules).filter("size(secrets) > 0").collect()
        assert (
            sorted_rows(find_indexed_secrets(corpus_df, index_df, rules).collect())
            == sorted_rows(expected)
            != []
        )


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_text(spark):
    corpus_df = documents(spark, [ROWS[0], *EDGE_CASE_ROWS])
    redacted_df = redact_secrets(corpus_df, mask="#")
    assert redacted_df.columns == corpus_df.columns
    expected = [(0, 'é😀 TOKEN = "#" and Api_Key:#'), *EDGE_CASE_ROWS]
    assert sorted_rows(redacted_df.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_secrets(documents(spark, [])).collect()
        == redact_secrets(documents(spark, [])).collect()
        == []
    )


def test_cli_writes_report(spark, tmp_path):
    documents(spark, ROWS[:1]).write.parquet(f"{tmp_path}/documents.parquet")
    main(["secret_report", str(tmp_path), f"{tmp_path}/report"])
    assert (
        spark.read.parquet(f"{tmp_path}/report").first().spans
        == "assign:3:44,hex:12:44,assign:50:71"
    )


def test_report_starts_assignment_spans_at_key_and_filters_on_value_length(
    spark, tmp_path
):
    # The credentials are fake. Each case is (text, counts by kind, base spans, all spans).
    cases = [
        ("password=12345678", (1, 0, 0), "assign:0:17", "assign:0:17"),
        ("password = 1234567", (0, 0, 0), "", ""),
        (
            f'😀 "ApiKey" : "{HEX}"',
            (1, 0, 1),
            "assign:3:46,hex:14:46",
            "assign:3:46,hex:14:46",
        ),
        (
            "AKIAXXXXXXXTOKEN=made-up-value",
            (1, 1, 0),
            "access:0:16,assign:11:30",
            "access:0:16,assign:11:30",
        ),
        ("token=ghp_" + "x" * 36, (1, 0, 0), "assign:0:46", "assign:0:46,github:6:46"),
        ("db://someone:madeup@example.org", (0, 0, 0), "", "url_password:13:19"),
        (None, (0, 0, 0), "", ""),
    ]
    documents(spark, list(enumerate(text for text, *_ in cases))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted_rows(secret_report(spark, str(tmp_path)).collect()) == [
        (doc_id, *counts, hashlib.sha256(base_spans.encode()).hexdigest(), all_spans)
        for doc_id, (_, counts, base_spans, all_spans) in enumerate(cases)
    ]


def test_report_matches_reference_on_fixture_documents(spark):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        secrets = reference_report(text)
        base_kinds = ("assign", "access", "hex")
        base_spans = ",".join(
            "%s:%d:%d" % secret for secret in secrets if secret[0] in base_kinds
        )
        counts = [sum(secret[0] == kind for secret in secrets) for kind in base_kinds]
        return (
            doc_id,
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            ",".join("%s:%d:%d" % s for s in secrets),
        )

    report = secret_report(spark, fixture_data_dir()).collect()
    assert sorted_rows(report) == sorted_rows(
        build_expected_row(*row) for row in read_fixture_rows()
    )
    assert any(row.n_assign for row in report)
