"""Test MinHash signatures against expected Jaccard similarity, and duplicate groups against a brute-force reference."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from loanlab.frames import create_literal_df
from loanlab.llm import near_duplicates
from loanlab.llm.components import connected_components
from loanlab.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from loanlab.llm.shingles import MinHashConfig
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def brute_force_duplicate_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    doc_words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in doc_words
    ]
    group_ids = list(range(len(rows)))
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= 80 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            group_ids = [
                group_ids[a] if group_id == group_ids[b] else group_id
                for group_id in group_ids
            ]
    min_doc_ids = {}
    for doc_id, group_id in sorted(
        (row[0], group_id)
        for row, group_id in zip(rows, group_ids, strict=True)
        if row[0] is not None
    ):
        min_doc_ids.setdefault(group_id, doc_id)
    return [
        (
            doc_id,
            len(shingles),
            min_doc_ids.get(group_id),
            min_doc_ids.get(group_id) == doc_id,
        )
        for (doc_id, _), shingles, group_id in zip(
            rows, shingle_sets, group_ids, strict=True
        )
    ]


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    config = MinHashConfig(words=1)
    pairs = [
        (generate_text(n, 90), replace_words(generate_text(n, 90), range(10), n))
        for n in range(400)
    ]
    hash_matches = np.array(
        [
            np.equal(*(config.signature(config.shingles(text)) for text in pair))
            for pair in pairs
        ]
    )
    for half in np.split(hash_matches, 2, axis=1):
        assert half.mean() == pytest.approx(0.8, abs=0.01)
    band_matches = hash_matches.reshape(len(pairs), config.bands, config.band_rows).all(
        axis=2
    )
    assert (
        band_matches.mean() == pytest.approx(0.8**config.band_rows, abs=0.015)
        and band_matches.any(axis=1).all()
    )


@pytest.mark.usefixtures("as_if_huge")
def test_duplicate_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_NODES", 16)
    rng = random.Random(0)
    base_text = generate_text("base", 100)
    boundary_words = generate_text("boundary", 11).split()
    variants = [
        replace_words(base_text, rng.sample(range(100), rng.randint(2, 6)), n)
        for n in range(120)
    ]
    edit_chain = [
        replace_words(generate_text("chain", 100), range(8 * step))
        for step in range(10)
    ]
    threshold_cases = [
        " ".join(words)
        for words in (boundary_words, boundary_words[:9], boundary_words[3:])
    ]
    texts = [
        *variants,
        *edit_chain,
        *threshold_cases,
        *[generate_text("copied")] * 70,
        "ONE",
        "",
        generate_text("nameless"),
    ]
    rows = [*enumerate(rng.sample(texts, len(texts))), *make_edge_case_rows()]

    actual_df = find_near_duplicates(
        documents(spark, rows, clashing=True), MinHashConfig(words=2)
    )
    assert_same_rows(actual_df.collect(), brute_force_duplicate_groups(rows, 2))


@pytest.mark.parametrize("crowd_probes", [1024, 0], ids=["compared", "ruled out first"])
def test_finds_pairs_in_buckets_skewed_by_shared_template(
    spark, monkeypatch, crowd_probes
):
    monkeypatch.setattr(near_duplicates, "CROWD_PROBES", crowd_probes)
    # With two single-row bands, texts that share 75% of their words usually hash to the same LSH buckets.
    texts = [
        f"{generate_text('template', 150)} {generate_text(n // 2 if n < 20 else n, 50)} {n}"
        for n in range(60)
    ]
    node_counts = []
    original_compare = near_duplicates._compare

    def compare_spy(groups_df, *args):
        node_counts.append(groups_df.select("node").distinct().count())
        return original_compare(groups_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    actual_df = find_near_duplicates(
        documents(spark, enumerate(texts)), MinHashConfig(bands=2, band_rows=1)
    )
    assert_same_rows(
        actual_df.collect(), brute_force_duplicate_groups(list(enumerate(texts)), 5)
    )
    assert node_counts[-1] > 40 if crowd_probes else node_counts[-1] <= 20


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text("original", 200)
    rows = [
        (3, replace_words(text, [50])),
        (2, text),
        (2, f"{text} "),
        (None, text),
        *make_edge_case_rows(),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, clashing=True))
    expected = documents(spark, set(make_edge_case_rows()), clashing=True).collect()
    actual = deduplicated_df.collect()
    assert [row.doc_id for row in actual if (row.text or "").startswith(text[:50])] == [
        2
    ]
    assert_same_rows([row for row in actual if row.doc_id != 2], expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [
        *pairwise(random.Random(0).sample(range(40), 40)),
        *((999, n) for n in range(100, 400)),
        (500, 500),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "a long, b long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 40), 0
    ) | dict.fromkeys([*range(101, 400), 999], 100)
