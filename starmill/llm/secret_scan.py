"""Pattern- and entropy-based secret detection, using only built-in Spark functions.

Known credential formats are matched by regex. In addition, every long run of a single character class is a
candidate. It is reported as a secret if the Shannon entropy of any sliding window reaches the threshold for
its class, unless it matches the allow-list.
"""

import re
from collections.abc import Sequence
from math import log2
from string import ascii_letters, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.corpus import KEY, join_doc_results, with_doc_keys
from starmill.llm.words import find_all, let


class SecretPattern(NamedTuple):
    """Regex rule that flags matches of ``pattern`` whose capture ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


class CharacterClass(NamedTuple):
    """Entropy rule that flags runs of ``alphabet`` in which a ``window`` reaches ``min_entropy`` bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float

    @property
    def pattern(self) -> str:
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


class AllowList(NamedTuple):
    """Patterns that suppress high-entropy findings, matched against the value itself or the preceding text."""

    values: Sequence[str] = ()
    lead_ins: Sequence[str] = ()


_ASSIGNMENT_REGEX = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

BASE_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_REGEX, group=2, min_chars=6),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

#: Each threshold detects at least 90% of random strings that are exactly one window long.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, 32, 3.3),
    CharacterClass("entropy_base32", ascii_uppercase + "234567", 24, 3.7),
    CharacterClass("entropy_base64", ascii_letters + digits + "+/_-", 24, 4.0),
)

ALLOW_LIST = AllowList(
    values=(
        "^[A-Za-z][a-z]*$|^[A-Z]*$",  # one long word
        "^(?:[A-Z]?[a-z]{2,}+|v?[0-9]{1,4}+(?![A-Za-z])|[/_-])++$",  # paths and identifiers made of words
        "^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # UUIDs
        "(?i)example|sample|placeholder|changeme|xxxxxx|abcdefgh|01234567",  # placeholder values
    ),
    lead_ins=(
        r"(?i)(?:commit|checksum|digest|etag|md5|sha-?[0-9]{1,3})(?:sum)?\W{1,4}$",
        ";base64,$",
    ),
)

_LEFT_CONTEXT_CHARS = 32


def max_window_entropy(candidate: Column, alphabet: str, window_size: int) -> Column:
    """Return the maximum sliding-window entropy in bits per character, or null if no full window fits.

    The entropy is log2(window_size) - sum(c * log2(c)) / window_size over the character counts c. It is updated
    incrementally: each step adds one character and removes one, changing two counts and two terms of the sum.
    """
    entropy_terms = F.array(
        *[
            F.lit(count * log2(count) if count else 0.0)
            for count in range(window_size + 2)
        ]
    )

    def scan_windows(codes: Column) -> Column:
        def advance_window(acc: Column, position: Column) -> Column:
            counts = acc["counts"]
            incoming = codes[position]
            outgoing = F.get(codes, position - window_size)

            def term_delta(code: Column, increment: int) -> Column:
                return F.when(F.isnull(code), 0).otherwise(
                    entropy_terms[counts[code] + increment]
                    - entropy_terms[counts[code]]
                )

            def update_count(count: Column, code: Column) -> Column:
                return (
                    count
                    + (code == incoming).cast("int")
                    - code.eqNullSafe(outgoing).cast("int")
                )

            term_sum = acc["sum"] + F.when(incoming == outgoing, 0).otherwise(
                term_delta(incoming, 1) + term_delta(outgoing, -1)
            )
            min_sum = F.when(
                position >= window_size - 1, F.least(acc["lowest"], term_sum)
            )
            return build_state(F.transform(counts, update_count), term_sum, min_sum)

        initial_state = build_state(
            F.array_repeat(F.lit(0), len(alphabet)),
            F.lit(0.0),
            F.lit(None).cast("double"),
        )
        positions = F.sequence(F.lit(0), F.size(codes) - 1)
        return F.aggregate(
            positions,
            initial_state,
            advance_window,
            lambda acc: F.round(log2(window_size) - acc["lowest"] / window_size, 9),
        )

    def build_state(counts: Column, term_sum: Column, min_sum: Column) -> Column:
        return F.struct(
            counts.alias("counts"), term_sum.alias("sum"), min_sum.alias("lowest")
        )

    return let(
        F.transform(
            F.split(candidate, ""), lambda char: F.position(char, F.lit(alphabet)) - 1
        ),
        scan_windows,
    )


def _find_matches(docs: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return one row per match with its ``rule`` (pattern index), ``value``, ``lead_in``, ``start`` and ``end``.

    Spark does not return match offsets, so they are computed as a running sum of match and gap lengths.
    """

    def extract_matches(rule_index: int, pattern: str) -> Column:
        def build_match_structs(values: Column, gaps: Column) -> Column:
            return F.transform(
                values,
                lambda value, match_index: F.struct(
                    F.lit(rule_index).alias("rule"),
                    match_index.alias("number"),
                    value.alias("value"),
                    F.length(gaps[match_index]).alias("gap"),
                    F.right(gaps[match_index], F.lit(_LEFT_CONTEXT_CHARS)).alias(
                        "lead_in"
                    ),
                ),
            )

        def with_gaps(values: Column) -> Column:
            matches = let(
                F.split("text", pattern), lambda gaps: build_match_structs(values, gaps)
            )
            return F.when(F.size(values) > 0, matches).otherwise(F.array())

        return let(find_all("text", pattern), with_gaps)

    cumulative_window = Window.partitionBy(*KEY, "rule").orderBy("number")
    return (
        with_doc_keys(docs)
        .select(
            *KEY,
            F.inline(
                F.concat(
                    *[
                        extract_matches(rule_index, pattern)
                        for rule_index, pattern in enumerate(patterns)
                    ]
                )
            ),
        )
        .distinct()
        .withColumn(
            "end", F.sum(F.col("gap") + F.length("value")).over(cumulative_window)
        )
        .withColumn("start", F.col("end") - F.length("value"))
    )


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = BASE_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: AllowList = ALLOW_LIST,
) -> DataFrame:
    """Return (doc_id, spans) with a (start, rule, end, kind, entropy) span per secret. Secret values are omitted.

    Offsets are zero-based code points, end-exclusive. Spans of different kinds may overlap; those with the same
    start are ordered by ``rule``, their index in ``patterns`` followed by ``classes``. Matches of ``patterns``
    have null ``entropy`` and are never suppressed by the allow-list.

    Null and empty texts have no spans. Duplicate rows, null ids and other columns follow the package conventions.
    """
    rules = [*patterns, *classes]
    value = F.col("value")
    is_allowed = F.lit(False)
    entropy = F.lit(None).cast("double")
    is_secret = F.lit(False)
    for column, allow_patterns in (value, allow_list.values), (
        F.col("lead_in"),
        allow_list.lead_ins,
    ):
        for pattern in allow_patterns:
            is_allowed |= column.rlike(pattern)
    for rule_index, rule in enumerate(rules):
        matches_rule = F.col("rule") == rule_index
        if isinstance(rule, SecretPattern):
            is_secret |= matches_rule & (
                F.length(F.regexp_extract(value, rule.pattern, rule.group))
                >= rule.min_chars
            )
        else:
            entropy = F.when(
                matches_rule & ~is_allowed,
                max_window_entropy(value, rule.alphabet, rule.window),
            ).otherwise(entropy)
            is_secret |= matches_rule & (F.col("entropy") >= rule.min_entropy)

    kind = F.lit([rule.kind for rule in rules])[F.col("rule")]
    span = F.when(
        is_secret, F.struct("start", "rule", "end", kind.alias("kind"), "entropy")
    )
    matches = _find_matches(docs, [rule.pattern for rule in rules]).withColumn(
        "entropy", entropy
    )
    spans_by_doc = matches.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    return join_doc_results(docs, spans_by_doc).select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )
