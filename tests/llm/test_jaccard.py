"""The parity-sketch join against comparing all pairs."""

import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerline.llm import jaccard
from offerline.llm.jaccard import (
    deduplicate_by_group,
    near_duplicate_groups,
    find_similar_pairs,
)
from offerline.llm.parity import SimilarityConfig, build_compact_sketch
from offerline.llm.queries import near_duplicates
from tests.compare import assert_same_records, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_table_rows,
    with_clashing_columns,
)


def shingle_set(text, size=5):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""),
    )
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, threshold=Fraction(4, 5)):
    holders = defaultdict(list)
    for key in sorted(sets):
        for shingle in sets[key]:
            holders[shingle].append(key)
    overlapping = {
        pair
        for keys in set(map(tuple, holders.values()))
        for pair in combinations(keys, 2)
    }
    return {
        (a, b)
        for a, b in overlapping
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }


def brute_force_components(texts):
    sets = {key: shingle_set(text) for key, text in texts.items()}
    group = {key: {key} for key in sets}
    for a, b in brute_force_similar_pairs(sets):
        if group[a] is not group[b]:
            group.update(dict.fromkeys(joined := group[a] | group[b], joined))
    return [
        {"doc_id": key, "n_shingles": len(sets[key]), "component_id": min(group[key])}
        for key in sets
    ]


def make_near_duplicate_texts(seed):
    """Families of texts in which each is a small edit of an earlier one, so that many lie near the threshold."""
    chance, texts = random.Random(seed), []
    for length in (1, 4, 8, 12, 19, 35, 37, 66, 70, 130, 140, 260):
        family = [generate_prose(seed + length, length).split()]
        for _ in range(14):
            words = list(chance.choice(family[-3:]))
            for _ in range(1 + length // 60):
                place = chance.choice([0, len(words), chance.randint(0, len(words))])
                words[place : place + chance.randint(0, 1)] = generate_prose(
                    chance.random(), 3
                ).split()[: chance.randint(0, 3)]
            family.append(words)
        texts += [chance.choice([" ", "\n", " \t"]).join(words) for words in family]
    chance.shuffle(texts)
    return dict(
        enumerate([*texts, *EDGE_CASE_TEXTS, texts[0].upper(), "É b", "é b", "É B"])
    )


@settings(max_examples=400)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([Fraction(4, 5), Fraction(51, 100), 1]),
    st.booleans(),
)
def test_sets_right_at_the_threshold_share_a_block_in_any_order(
    common, split, threshold, crowded
):
    likeness = SimilarityConfig(Fraction(threshold))
    chance = np.random.default_rng(common)
    different = int(common / threshold) - common
    hashes = chance.integers(0, 2**64, common + different, np.uint64)
    if crowded:
        # Multiples of the small sketches' widths all fall into one block.
        hashes = hashes // np.uint64(2**40) * np.uint64(32 * 33 * 17 * 35 * 3 * 37)
    left = hashes[: common + round(different * split)]
    right = hashes[round(different * split) :]
    band = min(len(left), len(right)).bit_length() - 1
    prefixes = []
    for own in (left, right):
        distance = dict(likeness.bands(len(own)))[band]
        prefixes.append(
            set(sorted(likeness.blocks(own, band, distance))[: distance + 1])
        )
    assert prefixes[0] & prefixes[1]
    differing = build_compact_sketch(left, band) ^ build_compact_sketch(right, band)
    assert np.unpackbits(differing.view(np.uint8)).sum() <= different


def test_the_sample_corpus_has_the_groups_of_all_pairs(spark, sample_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_data, "documents")
    }
    assert_same_records(
        collect_records(near_duplicates(spark, sample_data)),
        brute_force_components(texts),
    )


def test_chains_of_edits_have_the_groups_of_all_pairs_when_handled_like_a_large_corpus(
    spark, monkeypatch
):
    limits = {
        "jaccard._MANY_OUTSIDERS": 0,
        "jaccard._TILE_SHINGLES": 300,
        "documents._BROADCAST_KEYS": 0,
    }
    for limit, small in limits.items():
        monkeypatch.setattr(f"offerline.llm.{limit}", small)
    long = generate_prose(9, 60_000)
    texts = {
        **make_near_duplicate_texts(1),
        -1: long,
        -2: long[: len(long) * 9 // 10],
        -3: long[: len(long) // 2],
    }
    groups = near_duplicate_groups(
        with_clashing_columns(documents(spark, texts.items()))
    )
    assert_same_records(
        collect_records(groups.drop("key", "is_first")), brute_force_components(texts)
    )


def test_the_join_loses_no_link_between_different_sets(spark):
    texts = make_near_duplicate_texts(2)
    likeness = SimilarityConfig(Fraction(2, 3), shingle_words=3)
    sets = {key: shingle_set(text, 3) for key, text in texts.items()}
    set_ids = {own: key for key, own in reversed(sets.items()) if own}
    links, membership = find_similar_pairs(documents(spark, texts.items()), likeness)
    expected = brute_force_similar_pairs(
        {key: own for own, key in set_ids.items()}, likeness.threshold
    )
    assert sorted((row.doc_a, row.doc_b) for row in links.collect()) == sorted(expected)
    assert dict(membership.collect()) == {
        key: set_ids.get(own) for key, own in sets.items()
    }


def test_a_large_group_costs_one_check_per_member_and_one_row_of_it_stays(
    spark, monkeypatch
):
    checked, verified = [], jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda *given: checked.append(given[0].count()) or verified(*given),
    )
    original = generate_prose(1)
    staying = [
        (0, original),
        (1, generate_prose(2)),
        (1, generate_prose(3)),
        (None, generate_prose(4)),
        (2, None),
        (3, ""),
    ]
    rows = [
        *staying,
        *staying,
        (None, original),
        *((key, f"{original} {key // 2}") for key in range(10, 1010)),
    ]
    docs = with_clashing_columns(documents(spark, rows))

    kept = deduplicate_by_group(docs, near_duplicate_groups(docs))
    assert_same_records(
        collect_records(kept),
        collect_records(with_clashing_columns(documents(spark, staying))),
    )
    assert sum(checked) <= 2 * 500


def test_a_threshold_of_one_half_is_refused():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(Fraction(1, 2))
