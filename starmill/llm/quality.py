"""Judging documents by rules, and their hosts by how often the rules fail there. Built-in functions only.

A host that mostly serves junk is not trusted with the rest either. Its failure rate is first shrunk towards
that of the corpus, under a beta prior fitted to all hosts, so a few bad pages do not condemn a small host.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.corpus import with_doc_keys
from starmill.llm.words import (
    NON_WHITESPACE_PATTERN,
    count_covered_positions,
    find_all,
    let,
)
from starmill.operators.joins import lookup
from starmill.runtime import materialize

#: Each rule is a condition on the measures of a text under which it fails.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
RULES = {
    **BASE_RULES,
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "abusive": "n_distinct_insults >= 2 AND 200 * n_insults >= n_words",
}

#: Common English insults. Some have harmless meanings too, which is why the rule asks for different ones.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "halfwit",
    "idiot",
    "imbecile",
    "jackass",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "vermin",
    "worthless",
)

#: The prior counts for at least and at most so many documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)

_WINDOW_WORDS = 5


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text has more than once. Windows are compared by 64-bit hashes."""

    def window_hash(start: Column) -> Column:
        return F.xxhash64(*[words[start + ahead] for ahead in range(_WINDOW_WORDS)])

    def in_twins(ordered: Column) -> Column:
        def has_twin(window: Column, rank: Column) -> Column:
            return window["hash"].isin(
                F.get(ordered, rank - 1)["hash"], F.get(ordered, rank + 1)["hash"]
            )

        return count_covered_positions(
            F.filter(ordered, has_twin)["start"], _WINDOW_WORDS
        )

    def counted(hashes: Column) -> Column:
        windows = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            let(F.sort_array(windows), in_twins),
        )

    starts = F.when(
        F.size(words) > _WINDOW_WORDS,
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS),
    )
    return F.zeroifnull(let(F.transform(starts, window_hash), counted))


def _compute_metrics(text: Column, insults: Sequence[str]) -> Column:
    """A struct of all that the rules can refer to."""

    def chars(character_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))

    def measured(words: Column, lines: Column, abuse: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": chars("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": chars(r"\p{L}\p{M}"),
            "n_capitals": chars(r"\p{Lu}"),
            "n_insults": F.size(abuse),
            "n_distinct_insults": F.size(F.array_distinct(abuse)),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def abuse_in(lowered: Column) -> Column:
        # Few texts have any, and a plain search tells that much sooner than the pattern.
        suspect = F.exists(
            F.lit(list(insults)), lambda insult: F.contains(lowered, insult)
        )
        return F.when(
            suspect, find_all(lowered, rf"\b(?:{'|'.join(map(re.escape, insults))})\b")
        ).otherwise(F.array())

    parts = F.array(
        find_all(text, NON_WHITESPACE_PATTERN),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)),
        let(F.lower(text), abuse_in),
    )
    return let(parts, lambda found: measured(found[0], found[1], found[2]))


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The mean of the failure rates of ``hosts`` (documents, failures) and its weight, by the method of moments.

    The more the hosts differ beyond what chance explains, the less the prior weighs (Kleinman, 1973).
    """
    count, documents, failures, squared_sizes, squared_rates = hosts.selectExpr(
        "count(*)",
        "sum(documents)",
        "sum(failures)",
        "sum(pow(documents, 2))",
        "sum(pow(failures, 2) / documents)",
    ).first()
    lightest, heaviest = _PRIOR_WEIGHT_BOUNDS
    mean = failures / documents if count else 0.0
    if (
        not 0 < mean < 1
        or (spread := documents - squared_sizes / documents - (count - 1)) <= 0
    ):
        return mean, heaviest
    correlation = (
        (squared_rates - documents * mean**2) / (mean * (1 - mean)) - (count - 1)
    ) / spread
    return mean, (
        min(max(1 / correlation - 1, lightest), heaviest)
        if correlation > 0
        else heaviest
    )


def evaluate_hosts(checked: DataFrame, max_host_rate: float) -> DataFrame:
    """(host, host_rate, host_rejected) for rows (host, failed_rules). Both the shrunk and the raw rate must be high."""
    hosts = materialize(
        checked.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.size("failed_rules") > 0).alias("failures"),
        )
    )
    mean, weight = fit_beta_prior(hosts)
    shrunk = (F.col("failures") + mean * weight) / (F.col("documents") + weight)
    rejected = F.least(shrunk, F.col("failures") / F.col("documents")) > max_host_rate
    return hosts.select(
        "host", shrunk.alias("host_rate"), rejected.alias("host_rejected")
    )


def _apply_quality_rules(
    docs: DataFrame,
    carried: str,
    host_column: str = "source",
    rules: Mapping[str, str] = RULES,
    insults: Sequence[str] = INSULTS,
    max_host_rate: float = 0.6,
) -> DataFrame:
    source = F.lower(F.trim(F.col("row")[host_column].cast("string")))
    domain = F.regexp_replace(
        F.coalesce(F.try_parse_url(source, F.lit("HOST")), source), r"^www\.", ""
    )
    failed = F.array_compact(
        F.array(*[F.when(F.expr(condition), name) for name, condition in rules.items()])
    )
    measures = F.inline(F.array(_compute_metrics(F.col("text"), insults)))
    host = F.nullif(domain, F.lit("")).alias("host")
    checked = materialize(
        with_doc_keys(docs)
        .select(carried, measures, host)
        .withColumn("failed_rules", failed)
    )
    return (
        lookup(checked, evaluate_hosts(checked, max_host_rate), "host")
        .fillna({"host_rejected": False})
        .withColumn("kept", F.expr("size(failed_rules) = 0 AND NOT host_rejected"))
    )


def evaluate_quality(docs: DataFrame, **options) -> DataFrame:
    """Each document's id and measures, and (host, failed_rules, host_rate, host_rejected, kept).

    A document is kept if it fails none of ``rules`` (``RULES``, with the word list ``insults``) and the share of
    failing documents on its host is at most ``max_host_rate`` (0.6). A value just on a limit passes.
    ``host_column`` ("source") holds a domain or a URL. Words end at ASCII white space.

    Null and empty texts have no words and so are too short. A document without a host is judged on its own.
    Each instance of a repeated row counts for its host. Ids may be null, and other columns are ignored.
    """
    return _apply_quality_rules(docs, "doc_id", **options)


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    return _apply_quality_rules(docs, "row", **options).filter("kept").select("row.*")
