"""Test alias discovery and ticket linking against brute-force results. All labels are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr, format_string, lit

from tests.support import assert_same_rows, make_raw_df
from ticketloom.operators import aliases
from ticketloom.operators.aliases import SHORT_LABEL_LENGTH, discover_label_aliases
from ticketloom.operators.linking import linked_ticket_groups


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.parametrize(
    "few", [aliases.FEW, 0], ids=["as set", "every stencil crowded"]
)
def test_finds_aliases_across_label_lengths_and_edit_positions(spark, monkeypatch, few):
    monkeypatch.setattr(aliases, "FEW", few)
    rng = random.Random(0)
    alphabet = "abcé😀"

    def add_typos(label: str) -> str:
        for _ in range(rng.choice([1, 2, 2, 2, 3])):
            pos = rng.randrange(len(label) + 1)
            label = (
                label[:pos]
                + rng.choice(["", "", *alphabet])
                + label[pos + rng.randrange(2) :]
            )
        return label

    lengths = [*range(1, SHORT_LABEL_LENGTH + 9), 33, *range(46, 57), 64, 150]
    canonical_labels = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    counts = Counter(
        {add_typos(label): 1 for label in canonical_labels for _ in range(40)}
    )
    counts.update({label: rng.choice([20, 21, 400]) for label in canonical_labels})
    expected = []
    for alias, alias_count in counts.items():
        candidates = [
            (edit_distance(alias, target), -counts[target], target)
            for target in canonical_labels
            if counts[target] >= 20 * alias_count and abs(len(alias) - len(target)) <= 2
        ]
        distance, _, target = min(candidates, default=(3, 0, ""))
        if distance <= 2:
            expected.append(
                ("category", alias, target, distance, alias_count, counts[target])
            )

    labels_df = spark.createDataFrame(
        [(label.upper(),) for label in counts.elements()] + [(None,)]
    )
    assert len(expected) > 500
    assert_same_rows(
        discover_label_aliases(labels_df.toDF("category"), ["category"]), expected
    )


@pytest.mark.parametrize(
    "rows",
    ["20", "if(id = 7, 400, 20)", "if(id % 2 = 0, 20, 1)"],
    ids=["even", "one dominant", "mixed"],
)
def test_candidate_pairs_scale_near_linearly_for_templated_labels(spark, rows):
    def count_candidate_pairs(n_labels: int) -> int:
        location = format_string(
            "north campus, building seven, second floor, west, desk %05d", "id"
        )
        spellings_df = spark.range(n_labels).select(
            lit("location"), location, expr(rows)
        )
        label_stats_df = aliases.build_label_stats(
            spellings_df.toDF("column_name", "spelling", "rows")
        )
        return aliases.candidate_pairs(label_stats_df, dominance=20).count()

    assert count_candidate_pairs(1000) <= 6 * count_candidate_pairs(250)


def test_long_chains_stars_and_cycles_each_form_one_connected_component(spark):
    rng = random.Random(0)
    chain = [f"c{n:03d}" for n in rng.sample(range(300), 300)]
    star = [f"s{n:03d}" for n in range(200)]
    cycle = ["r1", "r2", "r3"]
    edges = [
        (key, f"C{n + offset}") for n, key in enumerate(chain) for offset in (0, 1)
    ]
    edges += [(key, "S") for key in star * 2]
    edges += [
        (key, f"R{(n + offset) % 3}")
        for n, key in enumerate(cycle)
        for offset in (0, 1)
    ]
    edges += [
        ("alone", "A"),
        (" alone", "A"),
        (None, "A"),
        ("x", "N/A"),
        ("y", "N/A"),
        ("z", "s"),
    ]
    raw_df = make_raw_df(
        spark, [{"incident_id": key, "number": number} for key, number in edges]
    )
    expected = [
        (key, min(component), len(component))
        for component in (chain, star, cycle)
        for key in component
    ]
    assert_same_rows(linked_ticket_groups(raw_df), expected)
