"""Generate candidate account pairs for scoring, using blocking to avoid an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import NOT_AVAILABLE, fold
from starmill.operators.columns import union_by_name
from starmill.operators.edits import find_one_edit_pairs
from starmill.operators.joins import lookup
from starmill.operators.pairs import generate_linked_pairs
from starmill.runtime import materialize

IDENTITY_ATTRIBUTES = ("first_name", "last_name", "birthdate")
ATTRIBUTES = (*IDENTITY_ATTRIBUTES, "gender", "country")

UNKNOWN = ""


def normalize_accounts(customers: DataFrame) -> DataFrame:
    """Return distinct rows of customer id and normalized string ``ATTRIBUTES``, with ``UNKNOWN`` for missing values."""
    normalized_cols = {name: fold(F.col(name).cast("string")) for name in ATTRIBUTES}
    accounts = customers.replace(
        NOT_AVAILABLE, UNKNOWN, ["gender", "country"]
    ).withColumns(normalized_cols)
    return accounts.select("customer_id", *ATTRIBUTES).fillna(UNKNOWN).distinct()


def generate_candidate_pairs(accounts: DataFrame) -> DataFrame:
    """Return profile pairs (a, b) whose names and birthdate differ by at most one typo or one missing value.

    A profile is a struct of all ``ATTRIBUTES``; a profile shared by several accounts is paired with itself.
    ``weight`` is the number of links needed to connect the accounts, so it grows linearly rather than quadratically
    for a widely used placeholder name. Accounts with fewer than two known ``IDENTITY_ATTRIBUTES`` are too
    ambiguous to match and are excluded.
    """
    known_count = sum(
        (F.col(name) != UNKNOWN).cast("int") for name in IDENTITY_ATTRIBUTES
    )
    profiles = materialize(
        accounts.filter(known_count >= 2).groupBy(*ATTRIBUTES).count()
    )
    profile = F.struct(*ATTRIBUTES)
    exact_pairs = profiles.filter("count > 1").select(
        profile.alias("a"), profile.alias("b"), F.expr("count - 1 AS weight")
    )

    members = profiles.select(
        F.struct(*IDENTITY_ATTRIBUTES).alias("group"), profile.alias("member")
    )
    identities = members.groupBy("group").count()
    self_links = identities.filter("count > 1").selectExpr(
        "group AS group_a", "group AS group_b"
    )
    links = materialize(
        union_by_name(
            [
                self_links,
                _find_typo_links(identities),
                _find_missing_value_links(identities),
            ]
        )
    )
    linked_members = lookup(
        members,
        links.selectExpr("explode(array(group_a, group_b)) AS group"),
        "group",
        "left_semi",
    )
    return union_by_name(
        [
            exact_pairs,
            generate_linked_pairs(linked_members, links)
            .distinct()
            .withColumn("weight", F.lit(1)),
        ]
    )


def _find_typo_links(identities: DataFrame) -> DataFrame:
    """Link identities that match on two attributes and have edit distance 1 on the third."""
    group = F.col("group")
    variants = [
        F.struct(
            group.withField(name, F.lit(None).cast("string")).alias("block"),
            group[name].alias("text"),
        )
        for name in IDENTITY_ATTRIBUTES
    ]
    block_values = identities.select("group", F.inline(F.array(*variants)))
    candidates = lookup(
        block_values,
        block_values.groupBy("block").count().filter("count > 1"),
        "block",
        "left_semi",
    )
    return find_one_edit_pairs(candidates).select("group_a", "group_b")


def _find_missing_value_links(identities: DataFrame) -> DataFrame:
    """Link each identity with one missing attribute to the identities that match it on the other two."""
    masked_identity = F.explode(
        F.array(
            *[
                F.col("group").withField(name, F.lit(UNKNOWN))
                for name in IDENTITY_ATTRIBUTES
            ]
        )
    )
    links = identities.select(
        F.col("group").alias("group_a"), masked_identity.alias("group_b")
    ).filter("group_a <> group_b")
    incomplete_identities = identities.filter(
        F.lit(UNKNOWN).isin(*[F.col("group")[name] for name in IDENTITY_ATTRIBUTES])
    )
    return lookup(
        links,
        incomplete_identities.selectExpr("group AS group_b"),
        "group_b",
        "left_semi",
    )
