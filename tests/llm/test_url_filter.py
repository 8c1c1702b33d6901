import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import to_sorted_tuples, uses_python_udf
from tests.support import frame, records
from tickloom.llm.jobs import URL_LIST, url_verdicts
from tickloom.llm.url_filter import RuleMiningConfig, filter_urls, mine_rules

URL_LIST_SCHEMA = "verdict string, host string, path string"
LABELLED_SCHEMA = "url string, verdict string"


def listed(spark):
    entries = [
        *URL_LIST,
        ("allow", "tie.test", "/"),
        ("block", "tie.test", "/"),
        ("block", None, "/"),
    ]
    return frame(
        spark,
        URL_LIST_SCHEMA,
        [dict(zip(("verdict", "host", "path"), entry)) for entry in entries],
    )


@pytest.fixture(scope="module")
def labels():
    """Generate labelled URL components: 'casino' is always blocked, 'free' only when combined with 'pills'."""
    rng = random.Random(0)
    choices = (
        ("casino", "free", "news", "shop"),
        ("test", "invalid"),
        ("pills", "books", "maps"),
    )
    triples = [tuple(map(rng.choice, choices)) for _ in range(400)]
    return [
        (
            *t,
            (
                "block"
                if t[0] == "casino" or (t[0], t[2]) == ("free", "pills")
                else "allow"
            ),
        )
        for t in triples
    ]


@pytest.fixture(
    scope="module",
    params=[RuleMiningConfig.max_itemsets, 0],
    ids=["all frequent sets", "only promising sets"],
)
def rules(request, spark, labels):
    rows = [
        {"url": f"http://{a}.{b}/{c}/{n}", "verdict": verdict}
        for n, (a, b, c, verdict) in enumerate(labels)
    ]
    edge_cases = [
        {"url": None, "verdict": "block"},
        {"url": "http://news.test/"},
        *[rows[0]] * 500,
    ]
    return mine_rules(
        frame(spark, LABELLED_SCHEMA, rows + edge_cases),
        RuleMiningConfig(min_support=0.02, max_itemsets=request.param),
    )


def test_mined_rules_match_brute_force_itemset_counts(rules, labels):
    itemset_counts, rule_counts = Counter(), Counter()
    for name, domain, page, verdict in labels:
        tokens = sorted([f"host:{name}", f"host:{domain}", f"path:{page}"])
        subsets = [
            subset for size in (1, 2, 3) for subset in combinations(tokens, size)
        ]
        itemset_counts.update(subsets)
        rule_counts.update((subset, verdict) for subset in subsets)
    strong_rules = {
        rule: n / itemset_counts[rule[0]]
        for rule, n in rule_counts.items()
        if n >= 8 and n / itemset_counts[rule[0]] >= 0.9
    }
    expected = {
        (tokens, verdict): confidence
        for (tokens, verdict), confidence in strong_rules.items()
        if all(
            strong_rules.get((subset, verdict), 0) < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    }
    assert {
        (tuple(rule["tokens"]), rule["verdict"]): rule["confidence"]
        for rule in records(rules)
    } == expected
    assert (("host:free", "path:pills"), "block") in expected


def test_url_list_overrides_mined_rules_and_edge_case_urls_get_a_verdict(spark, rules):
    long_host = "a." * 20_000 + "net"
    cases = [
        (
            "https://WWW.Example.COM/en/x?y#z",
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
        ("http://ÉA.net/fr/\n1", "Éa.net", "/fr/\n1", "net/fr/", "block"),
        (f"http://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
        ("http://casino.com/", "casino.com", "/", "com/", "allow"),
        ("http://my-casino.example/", "my-casino.example", "/", None, "block"),
        (
            "http://free.example/cheap-pills",
            "free.example",
            "/cheap-pills",
            None,
            "block",
        ),
        (
            "http://free.example/cheap-pills",
            "free.example",
            "/cheap-pills",
            None,
            "block",
        ),
        ("http://free.example/music", "free.example", "/music", None, "allow"),
        ("casino.test/pills", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = frame(
        spark,
        "url string, host int, verdict int, tokens int",
        [{"url": c[0], "tokens": 7} for c in cases],
    )
    verdicts_df = filter_urls(pages_df, listed(spark), rules)
    assert not uses_python_udf(verdicts_df)
    actual = to_sorted_tuples(
        records(verdicts_df), "url", "host", "path", "rule", "verdict", "tokens"
    )
    assert actual == sorted(((*case, 7) for case in cases), key=repr)


def test_many_shared_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"part{i}" for i in range(60))
    rows = [{"url": f"http://a.test/{path}/{i}", "verdict": "block"} for i in range(20)]
    assert {
        len(rule["tokens"])
        for rule in records(mine_rules(frame(spark, LABELLED_SCHEMA, rows)))
    } == {1}


def test_trailing_tokens_of_long_urls_form_rules_and_affect_confidence(spark):
    slug = "/".join(f"part{i}" for i in range(40))
    labelled_paths = [
        (f"{slug}/casino", "block"),
        (f"{slug}/offer", "allow"),
        ("offer", "block"),
    ]
    rows = [
        {"url": f"http://a.test/{path}/{n}", "verdict": verdict}
        for path, verdict in labelled_paths
        for n in range(10)
    ]
    # Add each path segment on its own so that no two segments always co-occur.
    rows += [
        {"url": f"http://a.test/{segment}", "verdict": "allow"}
        for segment in slug.split("/")
    ]
    actual = to_sorted_tuples(
        records(mine_rules(frame(spark, LABELLED_SCHEMA, rows))),
        "tokens",
        "verdict",
        "confidence",
        "support",
    )
    expected = [
        (["path:casino"], "block"),
        *((["path:offer", f"path:{segment}"], "allow") for segment in slug.split("/")),
    ]
    assert actual == sorted(((*rule, 1.0, 10 / 70) for rule in expected), key=repr)


def test_rule_length_is_not_capped(spark):
    words = ["buy", "cheap", "fast", "free", "pills"]
    labelled_slugs = [
        (words, "block"),
        *((subset, "allow") for subset in combinations(words, 4)),
    ]
    rows = [
        {"url": f"http://a.b.c.d.e.f.g.test/{'-'.join(slug)}/{n}", "verdict": verdict}
        for slug, verdict in labelled_slugs
        for n in range(5)
    ]
    actual = to_sorted_tuples(
        records(mine_rules(frame(spark, LABELLED_SCHEMA, rows))), "tokens", "verdict"
    )
    assert actual == [([f"path:{word}" for word in words], "block")]


def test_single_site_rules_do_not_block_other_sites(spark):
    labelled_prefixes = [
        ("a.test/en", "block"),
        ("a.test/de", "allow"),
        ("b.test/poker", "block"),
        ("m.c.test/poker", "block"),
    ]
    rows = [
        {"url": f"http://{prefix}/{n}", "verdict": verdict}
        for prefix, verdict in labelled_prefixes
        for n in range(5)
    ]
    expected = {
        "http://m.a.test/en/": "block",
        "http://d.example/en/": "allow",
        "http://d.example/poker": "block",
    }
    pages_df = frame(spark, "url string", [{"url": url} for url in expected])
    verdicts_df = filter_urls(
        pages_df,
        frame(spark, URL_LIST_SCHEMA, []),
        mine_rules(frame(spark, LABELLED_SCHEMA, rows)),
    )
    assert dict(verdicts_df.select("url", "verdict").collect()) == expected


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(9)]
    rules = [
        (
            rng.choice([0.9, 1]),
            rng.choice([0.1, 0.2]),
            rng.choice(["allow", "block"]),
            [f"path:{w}" for w in itemset],
        )
        for itemset in rng.sample(
            [*combinations(words, 2), *combinations(words, 3)], 25
        )
    ]
    schema = "confidence double, support double, verdict string, tokens array<string>, site string"
    rules_df = frame(
        spark,
        schema,
        [
            dict(zip(("confidence", "support", "verdict", "tokens"), rule))
            for rule in rules
        ],
    )
    pages_df = frame(
        spark,
        "url string",
        [{"url": f"x://y/{'/'.join(rng.sample(words, 4))}"} for _ in range(200)],
    )
    for row in records(
        filter_urls(pages_df, frame(spark, URL_LIST_SCHEMA, []), rules_df)
    ):
        matching_rules = [
            rule
            for rule in rules
            if all(token.removeprefix("path:") in row["url"] for token in rule[3])
        ]
        assert (row["verdict"], row["mined_rule"]) == max(
            matching_rules, default=(0, 0, "allow", None)
        )[2:]


def test_empty_tables(spark):
    empty_df = frame(spark, LABELLED_SCHEMA, [])
    assert filter_urls(
        empty_df, frame(spark, URL_LIST_SCHEMA, []), mine_rules(empty_df)
    ).isEmpty()


def test_job_applies_longest_matching_entry_to_each_page(spark, data_root):
    pages = (
        pq.read_table(data_root / "sf0.01" / "pages.parquet")
        .sort_by("page_id")
        .to_pylist()
    )
    for page, row in zip(
        pages,
        records(url_verdicts(spark, str(data_root / "sf0.01")), "page_id"),
        strict=True,
    ):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_entries = [
            (h + p, v)
            for v, h, p in URL_LIST
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        rule, verdict = max(
            matching_entries,
            key=lambda entry: len(entry[0]),
            default=(None, row["verdict"]),
        )
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (
            host,
            path,
            rule,
            verdict,
        )
        assert verdict in ("allow", "block")
