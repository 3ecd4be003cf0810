from __future__ import annotations

import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    edit_distance,
    read_fixture_rows,
    sorted_rows,
    generate_text,
)
from tests.support import fixture_data_dir, get_query_plan
from tickpulse.llm.licenses import (
    BASE_NOTICES,
    Notice,
    NoticeFinder,
    find_license_notices,
    license_report,
)


def extract_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


@pytest.mark.parametrize(
    "notice", [Notice("x", "general public license", 3), Notice("x", "a cab a cab", 2)]
)
def test_finds_closest_word_span_within_max_edits(notice):
    finder = NoticeFinder([notice])
    rng = random.Random(1)
    for _ in range(400):
        # Intentionally corrupt the notice with random edits.
        chars = list(notice.wording)
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "a", "é", " "])
        text = f"{rng.choice(['', 'so ', 'a '])}{''.join(chars)}{rng.choice(['', ' b', 's', 'ions x'])}"
        words = extract_words(text)
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(edit_distance(notice.wording, span) for span in spans)
        matches = finder.scan(text)[1]
        assert min((match[5] for match in matches), default=None) == (
            min_distance if min_distance <= notice.max_edits else None
        ), text
        assert all(
            edit_distance(notice.wording, " ".join(extract_words(text[m[3] : m[4]])))
            == m[5]
            for m in matches
        ), text


def test_match_offsets_refer_to_original_text(spark):
    # The notices are intentionally misspelled.
    text = "😀 Über: MOZILA  Public-Licence (2.0);\ncc by CC_BY"
    long_text = generate_text("long", 300_000) + " MIT License"
    scanned_df = find_license_notices(
        documents(spark, [(1, text), (2, long_text), *EDGE_CASE_ROWS])
    )
    rows = scanned_df.collect()
    assert sorted_rows(
        (row.doc_id, row.n_words) for row in rows if not row.notices
    ) == sorted_rows(
        (doc_id, len(extract_words(edge_case_text)))
        for doc_id, edge_case_text in EDGE_CASE_ROWS
    )
    matches = {
        row.doc_id: [
            (m.label, m.word, row.text[m.start : m.end], m.edits) for m in row.notices
        ]
        for row in rows
    }
    assert matches[1] == [
        ("mpl", 2, "MOZILA  Public-Licence", 2),
        ("cc-by", 7, "cc by", 0),
        ("cc-by", 9, "CC_BY", 0),
    ]
    assert matches[2] == [("mit", 300_000, "MIT License", 0)]
    assert "Exchange" not in get_query_plan(scanned_df)
    assert get_query_plan(scanned_df).count("per_chunk") == 1


def test_misspelled_license_name_is_labeled_but_not_counted_as_exact_match(
    spark, tmp_path
):
    # The license names are intentionally misspelled.
    texts = [
        "GNU General Public Licence",
        "Apache Licence 2.0",
        "MIT Licence",
        "MIT Licence, MIT License",
        "cc my pal",
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted_rows(
        license_report(spark, str(tmp_path)).drop("n_words").collect()
    ) == [
        (0, 0, None, None, "", "gpl", 1 - 1 / 26),
        (1, 0, None, None, "", "apache", 1 - 1 / 14),
        (2, 0, None, None, "", "mit", 1 - 1 / 11),
        (3, 1, 2, 2, "mit", "mit", 1.0),
        (4, 0, None, None, "", "", 0.0),
    ]


def test_matches_respect_word_boundaries():
    assert NoticeFinder(BASE_NOTICES).scan(
        "permit license, mit licensed, acc by, cc byé"
    ) == (8, [])


def test_rejects_notice_not_longer_than_max_edits():
    with pytest.raises(ValueError, match="cannot have 2 edits"):
        NoticeFinder([Notice("x", "cc", 2)])


def test_empty_input_returns_no_rows(spark):
    assert find_license_notices(documents(spark, [])).collect() == []


def test_license_report_on_fixture_data(spark):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        words = extract_words(text)
        phrases = [(notice.wording.split(), notice.label) for notice in BASE_NOTICES]
        matches = [
            (pos, label)
            for phrase, label in phrases
            for pos in range(len(words))
            if words[pos : pos + len(phrase)] == phrase
        ]
        starts = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            doc_id,
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    report = license_report(spark, fixture_data_dir()).collect()
    assert sorted_rows(row[:6] for row in report) == sorted_rows(
        build_expected_row(*row) for row in read_fixture_rows()
    )
    assert all(
        set(row.base_labels.split(",")) <= set(row.labels.split(","))
        for row in report
        if row.n_base
    )
    assert {row.score for row in report} == {0.0, 1.0}
