import random
import re

import pytest

from rosterdock.llm.queries import URL_RULES
from rosterdock.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from tests.helpers import to_multiset, create_df
from tests.llm.corpora import with_clashing_columns


def pages(spark, urls):
    return create_df(spark, [(url,) for url in urls], "url string")


def matches_rule(rule, host, path):
    def glob_to_regex(glob):
        return "".join(
            {"*": ".*", "?": "."}.get(character) or re.escape(character)
            for character in glob
        )

    rule_host, slash, rule_path = rule.pattern.partition("/")
    return re.fullmatch(rf"(.*\.)?{glob_to_regex(rule_host)}", host) and re.match(
        glob_to_regex(slash + rule_path), path
    )


def test_random_wildcard_rules_match_regex_reference(spark):
    rng = random.Random(0)

    def random_string(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    patterns = [
        random_string("aab.é*?", 3, 7)
        + rng.choice(["", "/" + random_string("ab/é*?", 0, 6)])
        for _ in range(300)
    ]
    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), pattern)
        for pattern in [*patterns, "b/" + "a?" * 70]
    ]
    urls = [
        f"x://{random_string('ab.é', 0, 6)}{rng.choice(['', '/' + random_string('ab/é😀', 0, 8)])}"
        for _ in range(2000)
    ]
    rows = apply_url_rules(
        pages(spark, [*urls, "x://b/" + "aé" * 70]), rules, default=BLOCK
    ).collect()
    rules.sort(
        key=lambda rule: (-len(rule.pattern), rule.verdict == ALLOW, rule.pattern)
    )
    for row in rows:
        expected_rule = next(
            (rule for rule in rules if matches_rule(rule, row.host, row.path)), None
        )
        assert (row.rule, row.verdict) == (
            (expected_rule.pattern, expected_rule.verdict)
            if expected_rule
            else (None, BLOCK)
        )
    assert len({row.rule for row in rows}) > 30


def test_edge_case_rows(spark):
    long_path = "/es/" + "x" * 50_000
    expected = [
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        (
            "HTTP://WWW.Example.ORG/es/1?a=/b#c",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("http://example.org", "example.org", "", None, ALLOW),
        ("http://example.org?x=/es/", "example.org", "", None, ALLOW),
        (
            "http://a.net/b.com/de/x://c.com/de/",
            "a.net",
            "/b.com/de/x://c.com/de/",
            None,
            ALLOW,
        ),
        ("http://Ü\n.com/de/\n", "Ü\n.com", "/de/\n", "com/de/", BLOCK),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            BLOCK,
        ),
    ]
    result_df = apply_url_rules(
        with_clashing_columns(pages(spark, [row[0] for row in expected])), URL_RULES
    )
    assert to_multiset(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(expected)


def test_empty_rules_and_empty_input(spark):
    assert to_multiset(
        apply_url_rules(pages(spark, ["a://b/c"]), []).drop("url")
    ) == to_multiset([("b", "/c", None, ALLOW)])
    assert apply_url_rules(pages(spark, []), URL_RULES).collect() == []


@pytest.mark.parametrize(("verdict", "pattern"), [("maybe", "org/"), (BLOCK, "/path")])
def test_rejects_malformed_rule(verdict, pattern):
    with pytest.raises(ValueError):
        UrlRule(verdict, pattern)
