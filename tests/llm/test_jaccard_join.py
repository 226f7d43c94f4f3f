"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from candleworks.llm import set_links
from candleworks.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from candleworks.llm.prefixes import compute_signatures
from tests.comparing import rows_of
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_words,
    words,
)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a large cluster near the threshold, an edit chain, small clusters of varied text length and footer-heavy texts."""
    rng = random.Random(2)
    base_words = generate_words(rng, 70)
    footer = generate_words(rng, 60)
    chain = [generate_words(rng, 60)]
    texts = [apply_random_edits(rng, base_words, rng.randrange(4)) for _ in range(120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    for original in (
        generate_words(rng, length)
        for length in (1, 2, 4, 5, 6, 8, 12, 20, 33, 67, 130, 260)
    ):
        texts += [
            original,
            original + ["more"],
            apply_random_edits(rng, original, 1),
            [word.upper() for word in original],
        ]
    texts += chain + [
        generate_words(rng, rng.randrange(25)) + footer for _ in range(40)
    ]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        *EDGE_CASE_ROWS,
        (9100, f"{LONG_TEXT} and a new end"),
    ]


ROWS = make_near_duplicate_corpus()


def brute_force_pairs(rows: list[tuple], n: int, percent: int) -> Counter:
    shingle_sets = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))}
        for w in (words(t) for _, t in rows)
    ]
    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and left and is_similar(left, right, percent)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    result = Counter()
    for start, (doc_id, _) in enumerate(rows):
        component = [start]
        for node in component:
            component += set(neighbors[node]).difference(component)
        component_id = min(
            (rows[node][0] for node in component if rows[node][0] is not None),
            default=None,
        )
        result[
            doc_id, len(shingle_sets[start]), component_id, len(neighbors[start])
        ] += 1
    return result


def is_similar(left: set, right: set, percent: int) -> bool:
    overlap = len(left & right)
    return 100 * overlap >= percent * (len(left) + len(right) - overlap)


@pytest.mark.parametrize(
    ("n", "percent", "tuning"),
    [
        (5, 75, {}),
        (5, 75, {"class_limits": (2, 6), "pack_sets": 7, "block_bytes": 20_000}),
        (2, 50, {"pack_sets": 30}),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, n, percent, tuning):
    result_df = find_similar_documents(documents(spark, ROWS), n, percent, **tuning)
    assert rows_of(result_df.drop("text_hash")) == brute_force_pairs(ROWS, n, percent)


def test_components_are_unchanged_without_link_counting(spark):
    result_df = find_similar_documents(
        documents(spark, ROWS), count_links=False, pack_sets=7
    )
    assert rows_of(result_df.drop("text_hash")) == Counter(
        row[:3] for row in brute_force_pairs(ROWS, 5, 75).elements()
    )


def test_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    rows = [
        (2, "a b c d e f g"),
        (1, "a b c d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
        (5, ""),
        (6, None),
    ]
    docs = documents(spark, [*rows, (None, "P Q R S T U")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and rows_of(
        deduplicated_df, "doc_id", "text"
    ) == Counter(rows[1:])


@pytest.fixture
def tiles_made(monkeypatch) -> list[int]:
    tile_counts, original_tiles = [], set_links._tiles

    def spy_tiles(packs, pack_pairs):
        tile_counts.append(original_tiles(packs, pack_pairs).count())
        return original_tiles(packs, pack_pairs)

    monkeypatch.setattr(set_links, "_tiles", spy_tiles)
    return tile_counts


def test_dense_cluster_links_are_counted_without_pairwise_comparison(spark, tiles_made):
    page = " ".join(f"word{i}" for i in range(200))
    rows = [
        (n, page.replace(f" word{n % 190 + 1} ", f" visitor{n} ")) for n in range(3000)
    ]
    assert rows_of(
        find_similar_documents(documents(spark, rows)), "component_id", "n_links"
    ) == {(0, 2999): 3000}
    assert tiles_made == [0]


def test_cluster_just_above_threshold_is_deduplicated_without_pairwise_comparison(
    spark, tiles_made
):
    page = " ".join(f"word{i}" for i in range(80))
    rows = [
        (n, page.replace(f" word{n % 70 + 5} ", f" visitor{n} ")) for n in range(3000)
    ]
    assert rows_of(drop_near_duplicates(documents(spark, rows)), "doc_id") == {(0,): 1}
    assert tiles_made == [0]


def make_templated_documents(count: int, suffix_lengths: range) -> list[tuple]:
    """Append unique suffixes to a 60-shingle template. Two documents match if their suffixes total at most 20 words."""
    template = [f"form{i}" for i in range(64)]
    suffixes = (
        [f"own{n}.{i}" for i in range(suffix_lengths[n % len(suffix_lengths)])]
        for n in range(count)
    )
    return [(n, " ".join(template + suffix)) for n, suffix in enumerate(suffixes)]


@pytest.mark.parametrize(
    ("own_words", "count_links"), [(range(7, 17), True), (range(15, 8, -1), False)]
)
def test_templated_document_links_depend_on_suffix_length(
    spark, own_words, count_links
):
    rows = make_templated_documents(60, own_words)
    rows += [rows[0], (None, rows.pop()[1])]
    result_df = find_similar_documents(
        documents(spark, rows), count_links=count_links
    ).drop("text_hash")
    assert rows_of(result_df) == Counter(
        row[: len(result_df.columns)]
        for row in brute_force_pairs(rows, 5, 75).elements()
    )


def test_templated_documents_near_threshold_are_compared_once_per_length(
    spark, tiles_made
):
    result_df = find_similar_documents(
        documents(spark, make_templated_documents(4000, range(9, 13)))
    )
    singletons = {(n, 0): 1 for n in range(3, 4000, 4)}
    assert (
        rows_of(result_df, "component_id", "n_links")
        == {(0, 2999): 1000, (0, 1999): 1000, (0, 1000): 1000} | singletons
    )
    assert tiles_made[0] <= 2


def make_group_with_unrelated_overlaps(count: int) -> list[tuple]:
    """Build near duplicates of a page, each with a unique suffix also found in an unrelated text and its duplicate."""
    page, texts = [f"word{i}" for i in range(100)], []
    for n in range(count):
        suffix = [f"remark{n}.{i}" for i in range(14)]
        texts += [page + suffix, *[suffix + [f"stray{n}"]] * 2]
    return list(enumerate(map(" ".join, texts)))


def test_large_cluster_is_not_rescanned_for_each_unrelated_overlap(spark, tiles_made):
    rows = make_group_with_unrelated_overlaps(100)
    assert rows_of(
        find_similar_documents(documents(spark, rows)).drop("text_hash")
    ) == brute_force_pairs(rows, 5, 75)
    assert tiles_made[0] <= 4


def test_tiles_of_one_cluster_are_distributed_across_tasks(spark, monkeypatch):
    tiles_per_task = []
    original_tiles = set_links._tiles

    def spy_tiles(*args):
        tiles_per_task.extend(
            original_tiles(*args)
            .rdd.mapPartitions(lambda partition: [sum(1 for _ in partition)])
            .collect()
        )
        return original_tiles(*args)

    monkeypatch.setattr(set_links, "_tiles", spy_tiles)
    rows = make_group_with_unrelated_overlaps(100)
    assert rows_of(
        find_similar_documents(documents(spark, rows), pack_sets=4).drop("text_hash")
    ) == brute_force_pairs(rows, 5, 75)
    assert max(tiles_per_task) < sum(tiles_per_task) / 2


def test_empty_input_has_no_components(spark):
    assert find_similar_documents(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_similar_sets_share_a_signature_even_if_rarest_tokens_differ(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 140), 511, 512, 700]:
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        widths = np.sort(
            rng.choice([1, 2, 3], union_size, p=rng.dirichlet([0.5] * 3))
        ).astype(np.int8)
        membership = np.full(union_size, 2)
        n_differing = union_size * (100 - percent) // 100
        membership[:n_differing] = rng.random(n_differing) < rng.choice([0, 0.5])
        left, right = (
            compute_signatures(int(mask.sum()), tokens[mask], widths[mask], percent, 3)
            for mask in (membership != 0, membership != 1)
        )
        assert np.intersect1d(left, right).size, union_size


def test_single_shared_frequent_token_yields_no_candidate_pair():
    tokens = np.random.default_rng(0).integers(0, 2**64, 199, np.uint64)
    token_sets = tokens[:100], np.concatenate([tokens[:1], tokens[100:]])
    shared_counts = [
        np.intersect1d(
            *(
                compute_signatures(100, s, np.full(100, width), 75, 3)
                for s in token_sets
            )
        ).size
        for width in (1, 2)
    ]
    assert shared_counts == [1, 0]
