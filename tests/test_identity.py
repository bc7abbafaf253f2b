"""Test identity resolution on synthetic customers with known duplicates."""

import random
import string
from datetime import date, timedelta
from itertools import combinations

from starmill.identity.clusters import build_identity_clusters
from starmill.identity.probabilities import compute_match_probabilities
from starmill.identity.queries import (
    customer_match_candidates,
    customer_match_probabilities,
)
from tests.compare import assert_rows

PEOPLE_SCHEMA = "customer_id bigint, first_name string, last_name string, birthdate date, gender string, country string"


def test_injected_duplicates_score_high_and_name_collisions_score_low(frame):
    rng = random.Random(0)
    names = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(300)]

    def make_person() -> tuple:
        dob = date(1950, 1, 1) + timedelta(rng.randrange(18_000))
        return (
            rng.choice(names[:20]),
            rng.choice(names),
            dob,
            rng.choice(["Female", "Male"]),
            rng.choice("ABCDE"),
        )

    def make_duplicate(first, last, dob, gender, country) -> tuple:
        variants = [
            (first, last, dob),
            (first, last[1:], dob),
            (f"{first}e", last, dob),
            (first.upper(), last, dob),
        ]
        return (*rng.choice(variants), rng.choice([gender, "n/a"]), country)

    people = {id_: make_person() for id_ in range(2000)}
    people |= {10_000 + id_: make_duplicate(*people[id_]) for id_ in range(100)}
    people |= {
        20_000 + id_: (*make_person()[:2], None, *make_person()[3:])
        for id_ in range(300)
    }

    scored = compute_match_probabilities(
        frame([(id_, *values) for id_, values in people.items()], PEOPLE_SCHEMA)
    ).collect()
    predicted_pairs = {
        (row.customer_id_a, row.customer_id_b)
        for row in scored
        if row.match_probability > 0.5
    }
    true_pairs = {(id_, 10_000 + id_) for id_ in range(100)}
    assert len(predicted_pairs & true_pairs) >= 98
    assert len(predicted_pairs - true_pairs) <= 3
    assert len(scored) > 150


def test_probabilities_are_defined_for_edge_case_and_empty_tables(
    spark, awkward_folder, empty_folder
):
    rows = customer_match_probabilities(spark, awkward_folder).collect()
    assert len({row[:2] for row in rows}) == len(rows) > 0
    assert all(
        row.customer_id_a < row.customer_id_b and 0 <= row.match_probability <= 1
        for row in rows
    )
    assert {
        row[:2] for row in customer_match_candidates(spark, awkward_folder).collect()
    } < {row[:2] for row in rows}
    assert customer_match_probabilities(spark, empty_folder).isEmpty()


def test_scores_all_pairs_with_identical_similar_or_null_last_names(frame):
    names = {1: "Lund", 2: "Lund", 3: "Lund", 4: "Lind", 5: None}
    people_df = frame(
        [
            (id_, "Ana", name, date(1980, 2, 3), "Female", "A")
            for id_, name in names.items()
        ],
        PEOPLE_SCHEMA,
    )
    assert_rows(
        compute_match_probabilities(people_df).select("customer_id_a", "customer_id_b"),
        combinations(names, 2),
    )


def test_clusters_high_frequency_name_without_pairwise_comparison(spark):
    ids_df = spark.range(1, 100_001)
    name_exprs = ["'Walk' AS first_name", "concat('In', id % 2) AS last_name"]
    customers_df = ids_df.selectExpr(
        "id AS customer_id", *name_exprs, "DATE '1970-01-01' AS birthdate"
    )
    clusters_df = build_identity_clusters(
        ids_df.selectExpr("id AS cst_id", "string(id) AS cst_key"), customers_df
    )
    assert_rows(
        clusters_df.groupBy("master_id", "cluster_size").count(),
        [(1, 100_000, 100_000)],
    )
