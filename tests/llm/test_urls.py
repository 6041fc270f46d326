import random
from collections import Counter
from urllib.parse import urlsplit

from ledgerloom.llm import urls
from ledgerloom.llm.queries import URL_RULES
from ledgerloom.sources.literals import create_dataframe
from tests.llm.support import collect_multiset, with_conflicting_columns


def run_judge_urls(spark, pages, redirects=()):
    rules = [*URL_RULES, ("block", "tie.test", "/"), ("allow", "tie.test", "/")]
    return urls.evaluate_urls(
        with_conflicting_columns(
            create_dataframe(spark, pages, "page_id long, url string, html string")
        ),
        urls.create_rule_table(spark, rules),
        create_dataframe(spark, redirects, "url string, target string"),
    )


def make_canonical_link_html(target):
    return f'<head><LINK href="{target}" rel="canonical"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://M.Example.ORG/es/1?x=/en": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19#a": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/19": ("example.org", "/EN/19", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://Éa.com/de/://x.org/": ("Éa.com", "/de/://x.org/", "com/de/", "block"),
        "http://a.com:8080/de/": ("a.com:8080", "/de/", None, "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(None, url, None) for url in cases] * 2
    actual = collect_multiset(
        run_judge_urls(spark, pages), "host", "path", "rule", "verdict"
    )
    assert actual == Counter(cases[url] for _, url, _ in pages)


def test_block_verdict_propagates_to_aliases_unless_one_is_explicitly_allowed(spark):
    blocked_url = "http://a.com/de/1"
    cases = [
        (
            "http://b.net/copy",
            "<p>filler</p>" * 20_000 + make_canonical_link_html(blocked_url),
            "block",
        ),
        ("https://www.b.net/copy/?utm_source=x#top", "", "block"),
        (
            "http://b.net/x/y",
            "<meta http-equiv=refresh content='0; URL=.././copy'>",
            "block",
        ),
        ("http://c.net/", make_canonical_link_html("//b.net/x/y"), "block"),
        ("http://hop.net/0", None, "block"),
        ("http://b.net/copy?page=2", "", "allow"),
        (
            "http://d.net/",
            f"<!-- {make_canonical_link_html(blocked_url)} --><script>{make_canonical_link_html(blocked_url)}",
            "allow",
        ),
        ("http://e.org/ok", make_canonical_link_html("http://a.com/de/2"), "allow"),
        ("http://f.net/", make_canonical_link_html("http://a.com/de/2"), "allow"),
        ("http://a.com/de/2", "", "block"),
        (None, make_canonical_link_html(blocked_url), "allow"),
    ]
    redirects = [(f"http://hop.net/{n}", f"/{n + 1}") for n in range(6)]
    redirects += [("http://hop.net/6", blocked_url)]
    result = run_judge_urls(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)], redirects
    )
    assert collect_multiset(result, "page_id", "verdict") == Counter(
        (n, c[2]) for n, c in enumerate(cases)
    )


def test_evaluate_urls_handles_empty_input(spark):
    assert run_judge_urls(spark, []).collect() == []


def test_random_redirect_graphs_match_reference_union_find(spark):
    rng = random.Random(0)
    hosts = ["example.org", "M.Example.org", "other.org", "a.com", *["b.net"] * 4]
    path_segments = ["es", "en", "fr", "de", "x"]
    all_urls = [
        f"https://{rng.choice(hosts)}/{rng.choice(path_segments)}/{n}"
        for n in range(400)
    ]
    redirects = [tuple(rng.sample(all_urls, 2)) for _ in range(120)]
    canonical_urls = {url: rng.choice(all_urls) for url in all_urls[:60]}
    parent = {url: url for url in all_urls}

    def find_root(url):
        return url if parent[url] == url else find_root(parent[url])

    def match_rule(url):
        host = urlsplit(url).hostname
        path = urlsplit(url).path
        matching_rules = [
            (domain + prefix, action)
            for action, domain, prefix in URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return (
            host,
            path,
            *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
        )

    for source, target in [*redirects, *canonical_urls.items()]:
        parent[find_root(source)] = find_root(target)
    pages, expected = [], Counter()
    for page_id, url in enumerate(all_urls[:300]):
        pages.append(
            (
                page_id,
                url,
                (
                    make_canonical_link_html(canonical_urls[url])
                    if url in canonical_urls
                    else None
                ),
            )
        )
        actions = {
            match_rule(alias)[3]
            for alias in all_urls
            if find_root(alias) == find_root(url)
        } - {None}
        *match_fields, action = match_rule(url)
        expected[
            page_id,
            *match_fields,
            action or ("block" if actions == {"block"} else "allow"),
        ] += 1
    assert sum(row[3:] == (None, "block") for row in expected) > 5
    assert (
        collect_multiset(
            run_judge_urls(spark, pages, redirects).drop("alias_class"), "*"
        )
        == expected
    )
