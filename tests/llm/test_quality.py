import random

import pytest

from starmill.llm.quality import fit_beta_prior, drop_low_quality, evaluate_quality
from tests.compare import assert_rows
from tests.llm.corpora import generate_text, rows


def test_quality_metrics_match_worked_example(corpus):
    text = "a b c d e f\n \n \na b c d e f\n#1 <Ä> a b c d"
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_lines",
        "n_capitals",
    ]
    assert_rows(
        evaluate_quality(corpus([(1, text)])).select(metric_cols),
        [(18, 21, 3, 1, 12, 3, 1)],
    )


def test_each_rule_flags_only_its_own_violation(corpus):
    # The low-quality and abusive texts are synthetic test data.
    words = generate_text(1, 40).split()
    texts_by_rule = {
        "": " ".join([*words, "v w x y z v w x y z"]),
        "too_short": " ".join(words[:9]),
        "repetitive": " ".join([*words[1:], "v w x y z v w x y z"]),
        "symbols": " | ".join(words),
        "repeated_lines": "\n".join([" ".join(words), *["menu"] * 4]),
        "word_length": " ".join(word * 4 for word in words),
        "few_letters": " ".join(str(number**3) for number in range(40)),
        "shouting": " ".join(words).upper(),
        "abusive": " ".join([*words, "You Stupid idiot!"]),
    }
    results = (
        evaluate_quality(corpus(enumerate(texts_by_rule.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(",".join(row.failed_rules), row.kept) for row in results] == [
        (rule, not rule) for rule in texts_by_rule
    ]


def test_drops_valid_pages_only_from_large_low_quality_hosts(corpus):
    def make_pages(host, n_valid: int, n_invalid: int) -> list[tuple]:
        return [
            (i, generate_text(i, 12) if i < n_valid else "", host)
            for i in range(n_valid + n_invalid)
        ]

    baseline_pages = [
        page for i in range(40) for page in make_pages(f"site{i}.example", 18, 2)
    ]
    spam_pages = [
        *make_pages("https://WWW.spam.example/a", 3, 0),
        *make_pages("spam.example", 0, 27),
    ]
    non_spam_pages = [
        *baseline_pages,
        *make_pages("small.example", 1, 2),
        *make_pages(None, 2, 30),
    ]
    assert_rows(
        drop_low_quality(corpus([*non_spam_pages, *spam_pages])),
        rows(page for page in non_spam_pages if page[1]),
    )


def test_fit_beta_prior_recovers_true_parameters(frame):
    rng = random.Random(0)
    doc_counts = [rng.randint(1, 60) for _ in range(3000)]
    hosts = [
        (count, rng.binomialvariate(count, rng.betavariate(2, 8)))
        for count in doc_counts
    ]
    assert fit_beta_prior(
        frame(hosts, "documents long, failures long")
    ) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    "hosts", [[], [(5, 2)], [(1, 0), (1, 1)], [(5, 0), (7, 0)], [(5, 5), (7, 7)]]
)
def test_uses_strong_prior_when_host_variance_cannot_be_estimated(frame, hosts):
    assert fit_beta_prior(frame(hosts, "documents long, failures long"))[1] == 1000
