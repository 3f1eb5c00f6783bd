import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from meterledger.llm import jaccard
from meterledger.llm.arrays import lengths_to_offsets
from meterledger.llm.jaccard import (
    keep_one_per_group,
    find_near_duplicate_groups,
    similarity_join,
)
from meterledger.llm.prefix_search import PrefixIndex
from meterledger.llm.queries import similar_document_groups
from tests.llm.corpus import (
    apply_random_edits,
    tokenize_lowercase,
    create_documents_df,
    generate_text,
    records,
    read_stored_rows,
    with_conflicting_columns,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = tokenize_lowercase(text)
    return set(zip(*(tokens[n:] for n in range(min(size, len(tokens))))))


def brute_force_groups(rows, size: int, percent: int) -> Counter:
    shingle_sets = [shingles(text, size) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for n, left in enumerate(shingle_sets):
        for m, right in enumerate(shingle_sets[:n]):
            overlap = len(left & right)
            if overlap and 100 * overlap >= percent * (
                len(left) + len(right) - overlap
            ):
                for member in (merged := groups[n] | groups[m]):
                    groups[member] = merged
    min_ids = [
        min((rows[m][0] for m in group if rows[m][0] is not None), default=None)
        for group in groups
    ]
    return Counter(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            min_ids,
            map(len, groups),
        )
    )


def brute_force_links(rows, size: int, percent: int) -> tuple[Counter, Counter]:
    shingle_sets = [frozenset(shingles(text, size)) for _, text in rows]
    ids_by_set = {
        left: [
            doc_id for (doc_id, _), right in zip(rows, shingle_sets) if right == left
        ]
        for left in shingle_sets
        if left
    }
    min_ids = {
        shingle_set: min(set(doc_ids) - {None}, default=None)
        for shingle_set, doc_ids in ids_by_set.items()
    }
    pairs, members = Counter(), Counter()
    for (doc_id, _), left in zip(rows, shingle_sets):
        neighbors = [
            right
            for right in ids_by_set
            if left and 100 * len(left & right) >= percent * len(left | right)
        ]
        members[
            doc_id,
            len(left),
            min_ids.get(left, doc_id),
            sum(len(ids_by_set[right]) for right in neighbors) - bool(left),
        ] += 1
        for right in neighbors:
            if right != left and min_ids[left] < min_ids[right]:
                pairs[
                    min_ids[left], min_ids[right], len(left & right) / len(left | right)
                ] = 1
    return pairs, members


def collect_multiset(df) -> Counter:
    return Counter(tuple(row.values()) for row in records(df))


def generate_near_duplicates() -> list[tuple]:
    """Generate near-duplicates above and below the threshold, including transitive chains and exact duplicates."""
    rng, texts = random.Random(5), []
    for cluster in range(6):
        members = [generate_text(cluster, 120, 300)]
        for i in range(45):
            members.append(
                apply_random_edits(
                    rng.choice(members), 100 * cluster + i, rng.choice([0, 1, 2, 3, 4])
                )
            )
        texts += members
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def test_groups_match_brute_force(spark, awkward_rows):
    def sequential_text(count: int) -> str:
        return " ".join(f"t{n}" for n in range(count))

    # 17 of 20 shingles is exactly the 85% threshold; 16 of 19 is just below it.
    boundary_rows = [
        (50, sequential_text(23)),
        (51, sequential_text(20).upper()),
        (52, sequential_text(22).replace("t", "s")),
        (53, sequential_text(19).replace("t", "s")),
    ]
    rows = [
        *awkward_rows,
        *generate_near_duplicates(),
        *boundary_rows,
        (60, "One"),
        (61, "a b c"),
        (62, "a  B c"),
        (63, "a b"),
        (64, ""),
    ]
    groups = collect_multiset(
        find_near_duplicate_groups(
            with_conflicting_columns(create_documents_df(spark, rows)), 4, 0.85
        )
    )
    assert groups == brute_force_groups(rows, 4, 85)
    assert {
        (51, 17, 50, 2),
        (53, 16, 53, 1),
        (9002, 0, 9002, 1),
        (9004, 1, 60, 2),
    } <= set(groups)


def test_striped_search_matches_brute_force(spark):
    rows = generate_near_duplicates()
    assert collect_multiset(
        find_near_duplicate_groups(
            create_documents_df(spark, rows), 5, 0.8, stripe_shingles=700
        )
    ) == brute_force_groups(rows, 5, 80)


@pytest.mark.parametrize("stripe_shingles", [700, 400_000])
def test_similarity_join_returns_unique_pairs_and_counts_duplicates(
    spark, awkward_rows, stripe_shingles
):
    rows = [
        *awkward_rows[:-1],
        *generate_near_duplicates(),
        (None, generate_near_duplicates()[0][1]),
    ]
    result = similarity_join(
        with_conflicting_columns(create_documents_df(spark, rows)),
        5,
        0.8,
        stripe_shingles,
    )
    pairs, members = brute_force_links(rows, 5, 80)
    assert len(pairs) > 100
    assert (collect_multiset(result.pairs), collect_multiset(result.members)) == (
        pairs,
        members,
    )


def generate_templated_documents(count: int) -> list[tuple]:
    """Generate documents from a 400-word template with 20 slots of 8 values each (about 70% similar, rarely 85%)."""
    rng = random.Random(9)
    return [
        (
            doc_id,
            " ".join(
                f"t{n}" if n % 20 != 10 else f"s{n}v{rng.randrange(8)}"
                for n in range(400)
            ),
        )
        for doc_id in range(count)
    ]


def test_full_shingle_sets_are_shuffled_only_for_sketch_candidates(spark, monkeypatch):
    rows = generate_templated_documents(300)
    rows += [
        (1_000 + doc_id, apply_random_edits(text, doc_id, 2))
        for doc_id, text in rows[:5]
    ]
    calls, original_forests = [], jaccard._forests

    def forests_spy(cells, sets, *args):
        calls.append(("shingles" in sets.columns, cells.count()))
        return original_forests(cells, sets, *args)

    monkeypatch.setattr(jaccard, "_forests", forests_spy)
    assert collect_multiset(
        find_near_duplicate_groups(create_documents_df(spark, rows), 4, 0.85)
    ) == brute_force_groups(rows, 4, 85)
    (_, sketch_count), (_, full_set_count) = sorted(calls)
    assert sketch_count > len(rows) and 10 <= full_set_count < 30


@pytest.mark.parametrize("percent", [30, 67])
def test_similarity_join_finds_all_pairs_across_set_sizes(spark, percent):
    rng = random.Random(percent)
    rows = [
        (n, generate_text(n, rng.choice([1, 2, 3, 5, 8, 13, 30, 50, 90]), 150))
        for n in range(250)
    ]
    rows += [
        (500 + n, " ".join(f"r{word}" for word in range(size)))
        for n, size in enumerate(range(1, 140, 3))
    ]
    assert (
        collect_multiset(
            similarity_join(
                create_documents_df(spark, rows), 1, percent / 100, 3_000
            ).pairs
        )
        == brute_force_links(rows, 1, percent)[0]
    )


def test_longer_prefixes_prune_candidates_without_false_negatives():
    rng = np.random.default_rng(1)
    sets = [np.sort(rng.choice(600, 100, replace=False)) for _ in range(300)]
    sets += [
        np.sort(np.append(np.delete(shingle_set, range(8)), 600 + np.arange(8)))
        for shingle_set in sets[:20]
    ]
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    index = PrefixIndex(
        np.concatenate(sets), lengths_to_offsets(sizes), sizes, Fraction(4, 5)
    )
    for probe in range(20):
        candidates, required_overlap = index.candidates(
            probe, np.arange(len(sets)) != probe
        )
        baseline_count = sum(
            bool(set(sets[probe][:21]) & set(other[:21])) for other in sets
        )
        assert required_overlap > 1 and len(candidates) < baseline_count / 4
        assert [array.tolist() for array in index.verified(probe, candidates)] == [
            [300 + probe],
            [92],
        ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, ""),
        (9, ""),
    ]
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = keep_one_per_group(documents)
    assert deduplicated_df.columns == documents.columns
    assert Counter(
        (row["doc_id"], row["text"], row["row"]) for row in records(deduplicated_df)
    ) == Counter((*row, "mine") for row in (rows[1], rows[3], *rows[5:]))


def test_column_names_are_case_insensitive(spark):
    deduplicated_df = keep_one_per_group(
        create_documents_df(spark, [(1, "a b"), (2, "a b")]).toDF("Doc_Id", "Text")
    )
    assert records(deduplicated_df) == [{"Doc_Id": 1, "Text": "a b"}]


def test_handles_empty_input_and_blank_text(spark):
    assert records(keep_one_per_group(create_documents_df(spark, []))) == []
    assert [records(df) for df in similarity_join(create_documents_df(spark, []))] == [
        [],
        [],
    ]
    assert collect_multiset(
        find_near_duplicate_groups(create_documents_df(spark, [(1, None), (2, " ")]))
    ) == Counter([(1, 0, 1, 1), (2, 0, 2, 1)])


def test_query_matches_brute_force_on_full_table(spark, small_dir):
    assert collect_multiset(
        similar_document_groups(spark, small_dir)
    ) == brute_force_groups(read_stored_rows(small_dir), 4, 85)
