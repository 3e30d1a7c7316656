from pyspark.sql import functions as F

from marketgauge.llm.queries import URL_RULES, read_table, url_verdicts
from marketgauge.llm.url_filter import host_reputations, classify_urls
from tests.llm.prose import sorted_tuples

PAGES = "page_id long, url string"
OUTCOMES = "url string, bad boolean"


def make_labeled_urls(host, num_bad, num_good):
    return [(f"http://{host}/page", True)] * num_bad + [
        (f"http://{host}/page", False)
    ] * num_good


def test_longest_matching_rule_takes_precedence(frame):
    expected = {
        "https://WWW.Example.org/es/1?q": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#/es/": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?next=/es/": ("example.org", "", None, "allow"),
        "ftp://É.com/de/a://b\nc": ("É.com", "/de/a://b\nc", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "x://" + "a" * 10**5: ("a" * 10**5, "", None, "allow"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(expected), (None, None), (10, None)]
    pages_df = frame(rows, PAGES).withColumns(
        {"host": F.lit(1), "site": F.lit(2), "bad": F.lit(3)}
    )
    classified_df = classify_urls(pages_df, frame([], OUTCOMES), URL_RULES).drop(
        "bad_rate", "bad_rate_low"
    )
    assert sorted_tuples(classified_df.collect()) == sorted_tuples(
        (key, *expected[url]) for key, url in rows
    )


def test_reputation_is_pooled_by_domain_and_requires_enough_labels(frame):
    labeled_urls = [(None, True), ("http://a.fine0.com/", None)]
    for domain in range(12):
        for host in "abc":
            labeled_urls += make_labeled_urls(f"{host}.fine{domain}.com", 2, 18)
    for host in "abcd":
        labeled_urls += make_labeled_urls(
            f"{host}.spam.com", 19, 1
        ) + make_labeled_urls(f"{host}.spam.co.uk", 19, 1)
    labeled_urls += make_labeled_urls("unlucky.fine0.com", 2, 0) + make_labeled_urls(
        "honest.spam.com", 5, 300
    )
    expected = {
        "http://a.spam.com/": "block",
        "http://user@A.spam.com.:8080/": "block",
        "http://unseen.spam.co.uk/": "block",
        "http://a.spam.com/fr/": "allow",
        "http://honest.spam.com/": "allow",
        "http://unlucky.fine0.com/": "allow",
        "http://unseen.com/": "allow",
        "http://unseen.co.uk/": "allow",
    }
    classified_df = classify_urls(
        frame(enumerate(expected), PAGES), frame(labeled_urls, OUTCOMES), URL_RULES
    )
    assert [row.verdict for row in classified_df.orderBy("page_id").collect()] == list(
        expected.values()
    )


def test_shrinkage_reduces_error_and_lower_bounds_cover_true_rates(frame, draw):
    true_rates, raw_rates, labeled_urls = {}, {}, []
    for domain in range(60):
        mean = draw.betavariate(1.5, 3)
        for host in (f"h{i}.d{domain}.net" for i in range(6)):
            true_rates[host], num_pages = draw.betavariate(
                30 * mean, 30 * (1 - mean)
            ), draw.randint(1, 12)
            num_bad = sum(draw.random() < true_rates[host] for _ in range(num_pages))
            raw_rates[host] = num_bad / num_pages
            labeled_urls += make_labeled_urls(host, num_bad, num_pages - num_bad)
    actual = host_reputations(frame(labeled_urls, OUTCOMES)).collect()
    squared_error = sum((row.bad_rate - true_rates[row.site]) ** 2 for row in actual)
    assert squared_error < 0.4 * sum(
        (raw_rates[host] - true_rates[host]) ** 2 for host in true_rates
    )
    assert (
        0.9
        < sum(row.bad_rate_low <= true_rates[row.site] for row in actual)
        / len(true_rates)
        < 1
    )


def test_ip_addresses_and_single_label_hosts_are_their_own_domain(frame):
    actual_df = host_reputations(
        frame(
            make_labeled_urls("10.0.0.1", 1, 1) + make_labeled_urls("local", 0, 1),
            OUTCOMES,
        )
    )
    assert sorted_tuples(
        actual_df.select("site", "domain", "suffix", "labelled").collect()
    ) == [
        ("10.0.0.1", "10.0.0.1", "", 2),
        ("local", "local", "local", 1),
    ]


def test_empty_pages_and_rules_return_empty_result(frame):
    assert classify_urls(frame([], PAGES), frame([], OUTCOMES)).isEmpty()


def test_classifies_every_page_in_corpus(spark, small_dir):
    actual = url_verdicts(spark, small_dir).collect()
    assert len(actual) == read_table(spark, small_dir, "pages").count()
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    assert all(row.verdict == verdict_by_rule[row.rule] for row in actual if row.rule)
    assert len({row.bad_rate for row in actual}) > 10
