"""All URLs in these tests are synthetic."""

import pytest

from taxaspark.llm import queries
from taxaspark.llm.url_filters import (
    ALLOW,
    UrlRule,
    compute_host_reputation,
    classify_urls,
)
from tests.llm.support import (
    assert_clashing_columns_kept,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, executed_plan, collect_rows, table

HOSTS = {
    **{f"h{n}_spam_co_uk": (28, 2) for n in range(6)},
    **{f"h{n}_fine{n % 3}_co_uk": (1 + n % 2, 29) for n in range(18)},
    "new_spam_co_uk": (0, 0),
    "unlucky_fine0_co_uk": (2, 0),
    "unknown_org": (0, 0),
}


def compute_reputation(spark, **hosts: tuple[int, int]):
    """Compute host reputation from ``(bad, good)`` page counts, adding one unlabeled page per host."""
    labels = {
        host.replace("_", "."): [True] * bad + [False] * good + [None]
        for host, (bad, good) in hosts.items()
    }
    rows = [
        (f"https://{host}/page", is_bad)
        for host, host_labels in labels.items()
        for is_bad in host_labels
    ]
    return compute_host_reputation(
        with_clashing_columns(table(spark, "url string, is_bad boolean", rows))
    )


def test_longest_matching_rule_applies_and_malformed_urls_have_empty_host(spark):
    cases = [
        (
            "http://A.Example.NET/en/X?q=/de/#top",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://example.net?next=/en/", "example.net", "", None, "allow"),
        (
            "ftp://É.example.com/de/a://b",
            "É.example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        ("://x.org/fr/a\nb", "x.org", "/fr/a\nb", "org/fr/", "allow"),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_clashing_columns(
        table(spark, "url string", [case[:1] for case in cases])
    )
    classified_df = classify_urls(
        pages_df, compute_reputation(spark), queries.URL_RULES
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )
    assert_clashing_columns_kept(classified_df)
    assert "Python" not in executed_plan(classified_df)


def test_sparse_host_shrinks_toward_domain_rate_when_sibling_hosts_are_similar(spark):
    reputation_df = compute_reputation(spark, **HOSTS)
    rates = {
        host: rest
        for host, *rest in collect_rows(
            reputation_df, "host", "bad_rate_low", "bad_rate", "bad_rate_high"
        )
    }
    assert all(0 <= low < mean < high <= 1 for low, mean, high in rates.values())
    assert (
        rates["new.spam.co.uk"][1]
        > 0.8
        > 0.5
        > rates["unlucky.fine0.co.uk"][1]
        > rates["h0.fine0.co.uk"][1]
    )


def test_many_labels_outweigh_domain_prior_but_two_bad_pages_do_not(spark):
    reputation_df = compute_reputation(spark, **HOSTS, hacked_fine1_co_uk=(60, 5))
    verdicts = {
        "h0.spam.co.uk/": "block",
        "hacked.fine1.co.uk/": "block",
        "h0.spam.co.uk/about": "allow",
    }
    verdicts |= {
        "unlucky.fine0.co.uk/": "allow",
        "unknown.org/": "allow",
        "unlisted.org/": "allow",
    }
    expected = [
        (f"http://{host_and_path}", verdict)
        for host_and_path, verdict in verdicts.items()
    ]
    classified_df = classify_urls(
        table(spark, "url string, verdict string", expected),
        reputation_df,
        [UrlRule(ALLOW, "uk", "/about")],
    )
    assert_same_rows(classified_df.select("url", "verdict"), expected)


def test_unseen_host_is_classified_like_known_unlabeled_host(spark):
    seen_hosts = HOSTS | {f"h{n}_casino{n % 4}_bet": (29, 1) for n in range(8)}
    verdicts = {
        "fresh.spam.co.uk": "block",
        "fresh.fine0.co.uk": "allow",
        "www.fresh.bet": "block",
    }
    pages_df = table(
        spark,
        "url string",
        [(f"http://{host}/",) for host in (*verdicts, "stranger.test")],
    )
    reference_df = compute_reputation(
        spark, **seen_hosts, **dict.fromkeys(verdicts, (0, 0))
    )
    lower_bounds = dict(collect_rows(reference_df, "host", "bad_rate_low"))
    expected = [
        (host, verdict, lower_bounds[host]) for host, verdict in verdicts.items()
    ]
    classified_df = classify_urls(pages_df, compute_reputation(spark, **seen_hosts))
    assert_same_rows(
        classified_df.select("host", "verdict", "bad_rate_low"),
        [*expected, ("stranger.test", "allow", None)],
    )


def test_single_host_uses_default_prior_centered_on_one_half(spark):
    assert collect_rows(compute_reputation(spark, a_test=(8, 2)), "bad_rate") == [
        (pytest.approx((5 + 8) / (10 + 10)),)
    ]


def test_extracts_domain_and_suffix_from_edge_case_hosts(spark):
    expected = [
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("www.taco.uk", "taco.uk", "uk"),
        ("guest@www.site.test.:8080", "site.test", "test"),
        ("192.0.2.1:80", "192.0.2.1", ""),
        ("localhost", "localhost", "localhost"),
        ("", "", ""),
    ]
    reputation_df = compute_reputation(spark, **{host: (0, 0) for host, *_ in expected})
    assert_same_rows(reputation_df.select("host", "domain", "suffix"), expected)


def test_url_verdicts_query_classifies_every_page(spark, data_dir):
    verdicts = collect_rows(
        queries.url_verdicts(spark, data_dir),
        "page_id",
        "rule",
        "verdict",
        "bad_rate_low",
    )
    assert sorted(row[0] for row in verdicts) == sorted(
        page["page_id"] for page in read_parquet_rows(data_dir, "pages")
    )
    verdict_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES}
    assert all(
        verdict == verdict_by_rule.get(rule, "block" if low > 0.5 else "allow")
        for _, rule, verdict, low in verdicts
    )
