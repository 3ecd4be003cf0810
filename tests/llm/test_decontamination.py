from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    edit_distance,
    read_fixture_rows,
    sorted_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, fixture_data_dir
from tickpulse.llm import qgrams
from tickpulse.llm.decontamination import (
    DecontaminationSettings,
    find_benchmark_matches,
    flag_contaminated,
    contamination_report,
    drop_contaminated,
)
from tickpulse.llm.qgrams import (
    NormalizedTexts,
    PassageIndex,
    build_normalization_table,
)

BENCHMARK_ITEMS = [
    (1, generate_text("one", 50)),
    (2, generate_text("two", 6)),
    (2, generate_text("two", 6)),
    (None, generate_text("three", 20)),
]
SHORT_BENCHMARK_ITEMS = [(4, None), (5, ""), (6, "same row")]


def benchmark(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", items)
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Return ``text`` with random insertions, deletions and substitutions."""
    chars = list(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
    return "".join(chars)


@pytest.mark.parametrize("hits_at_once", [50, 1 << 19])
@pytest.mark.parametrize("alphabet", ["ab", "abcdé"])
def test_qgram_filter_and_banded_alignment_match_full_alignment(
    monkeypatch, alphabet, hits_at_once
):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(alphabet)

    def random_string(min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    passages = [random_string(4, 36) for _ in range(12)] + ["a" * 20]
    noisy_passages = [
        apply_random_edits(passage + "ab", rng.randint(0, 6), rng)
        for passage in passages * 4
    ]
    texts = [
        random_string(0, 30) + noisy_passage + random_string(0, 3)
        for noisy_passage in noisy_passages
    ]
    texts += ["", "a" * 200, passages[0][:-1], passages[0][-1:]]
    index = PassageIndex(pa.array(passages), q=3, error_rate=0.2)
    matches = index.search(
        NormalizedTexts.of(pa.array(texts), build_normalization_table())
    ).T.tolist()

    distances = {
        (t, p): edit_distance(passage, text, anywhere=True)
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
    }
    assert {(t, p): edits for t, p, _, _, edits in matches} == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= index.budgets[pair[1]]
    }
    assert all(
        edit_distance(passages[p], texts[t][start:end]) == edits
        for t, p, start, end, edits in matches
    )


@pytest.mark.parametrize("hits_at_once", [50, 1 << 19])
@pytest.mark.parametrize("alphabet", ["ab", "abcdé"])
def test_sliding_window_search_matches_full_alignment(
    monkeypatch, alphabet, hits_at_once
):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(alphabet)
    items = ["".join(rng.choices(alphabet, k=size)) for size in (7, 20, 21, 45, 70)] + [
        "a" * 25
    ]
    passages = [
        item[i : i + 20] for item in items for i in range(max(1, len(item) - 19))
    ]
    texts = [
        apply_random_edits(
            item[rng.randrange(len(item) // 2) :][:32], rng.randint(0, 5), rng
        )
        for item in items * 4
    ]
    texts += ["", "a" * 60, items[4][40:] + items[4][:40]]
    index = PassageIndex(pa.array(items), q=3, error_rate=0.2, passage_chars=20)
    matches = index.search(
        NormalizedTexts.of(pa.array(texts), build_normalization_table())
    ).T.tolist()

    assert {(t, p): edits for t, p, _, _, edits in matches} == {
        (t, p): edits
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
        if (edits := edit_distance(passage, text, anywhere=True)) <= len(passage) // 5
    }
    assert all(
        edit_distance(passages[p], texts[t][start:end]) == edits
        for t, p, start, end, edits in matches
    )


def test_detects_partial_match_at_any_item_offset(spark):
    words = [*BENCHMARK_ITEMS[0][1].split(), *(f"w{n}" for n in range(20))]
    item = " ".join(words)
    passages = [item[i : i + 80] for i in range(len(item) - 79)]
    # Inject the maximum number of edits allowed per passage.
    misspelled = [
        "".join("x" if i % 10 == 5 else char for i, char in enumerate(passage))
        for passage in passages
    ]
    phrases = [" ".join(words[i : i + 13]) for i in range(len(words) - 12)]
    below_threshold = [" ".join(words[-12:]), " ".join(words[-13:]) + "x"]
    texts = [
        f"{generate_text(n, 5)} {excerpt} {generate_text(-n, 5)}"
        for n, excerpt in enumerate(below_threshold + passages + misspelled + phrases)
    ]
    clean_df = drop_contaminated(
        documents(spark, list(enumerate(texts))), benchmark(spark, [(1, item)])
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [0, 1]


def test_full_item_yields_single_match_covering_all_passages(spark):
    item = BENCHMARK_ITEMS[0][1]
    [match] = find_benchmark_matches(
        documents(spark, [(1, f"see: {item}!")]), benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    assert match[2:] == (1, 0, len(item) - 79, 5, 5 + len(item), 0)


@pytest.mark.parametrize("block_passages", [5, 1000])
def test_flags_contaminated_and_retains_clean_documents(spark, block_passages):
    item = BENCHMARK_ITEMS[0][1]
    contaminated = [
        (1, f"{generate_text(1, 30)} {item} {generate_text(2, 30)}"),
        (2, item.upper().replace(" ", "!!\n ")),
        (3, apply_random_edits(item, 12, random.Random(0))),
        (4, f"{generate_text(4, 9)} {item[101:225]}"),
        (5, f"{generate_text(5, 200_000)} {BENCHMARK_ITEMS[1][1]}"),
        (-4, BENCHMARK_ITEMS[3][1]),
        (None, item),
        *(row for row in EDGE_CASE_ROWS if row[1] == "twice the same row"),
    ]
    clean = [
        (10, generate_text(10, 500)),
        (11, item[:60]),
        (12, item[60:120]),
        *(row for row in EDGE_CASE_ROWS if row not in contaminated),
    ]
    input_dfs = documents(spark, contaminated + clean), benchmark(
        spark, BENCHMARK_ITEMS + SHORT_BENCHMARK_ITEMS
    )
    settings = DecontaminationSettings(block_passages=block_passages)

    report = flag_contaminated(*input_dfs, settings).collect()
    assert sorted_rows(
        (row.doc_id, row.item_ids) for row in report if row.contaminated
    ) == sorted_rows(
        [
            (1, [1]),
            (2, [1]),
            (3, [1]),
            (4, [1]),
            (5, [2]),
            (-4, []),
            (None, [1]),
            (-4, [6]),
            (-4, [6]),
        ]
    )
    assert len(report) == len(contaminated + clean)
    clean_df = drop_contaminated(*input_dfs, settings)
    assert clean_df.columns == input_dfs[0].columns
    assert sorted_rows(clean_df.select("doc_id", "text").collect()) == sorted_rows(
        clean
    )


def test_match_offsets_refer_to_original_text_and_ties_resolve_to_first(spark):
    excerpt = BENCHMARK_ITEMS[1][1].title().replace(" ", " -- ")
    text = f"😀 ... {excerpt}; again: {excerpt}."
    [match] = find_benchmark_matches(
        documents(spark, [(1, text)]), benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    assert (match.start, match.end, match.edits) == (6, 6 + len(excerpt), 0)


@pytest.mark.parametrize("long_items", [[], BENCHMARK_ITEMS])
def test_short_items_require_exact_word_match(spark, long_items):
    items = [(7, "What is 2+2?"), (8, "Why?"), (9, "?!"), *long_items]
    texts = [
        "😀 WHAT is 2 + 2; what is 2+2",
        "why",
        "somewhat is 2+2",
        "what is 2+23",
        "what is 2+3",
        "what is",
        "2+2",
    ]
    matches_df = find_benchmark_matches(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), benchmark(spark, items)
    )
    matches = matches_df.select("doc_id", "item_id", "start", "end", "edits").collect()
    assert sorted_rows(matches) == [(0, 7, 2, 15, 0), (1, 8, 0, 3, 0)]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)


def test_contamination_report_on_fixture_data(spark):
    items = read_fixture_rows("benchmark", ("item_id", "text"))
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in read_fixture_rows()
    }
    report = {
        row.doc_id: row
        for row in contamination_report(spark, fixture_data_dir()).collect()
    }
    assert {doc_id: row.item_ids for doc_id, row in report.items()} == expected
    assert any(row.contaminated for row in report.values())
