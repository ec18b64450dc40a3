"""Tests for URL rules and their propagation to aliases, using hand-computed expected results."""

import re
from urllib.parse import urldefrag, urljoin

import pytest
from pyspark.sql.functions import col, lit

from tallyhaul.llm import urls
from tallyhaul.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm.support import table
from tests.support import to_multiset, plan_of

RULES = [
    ("allow", "org", "/"),
    ("block", "Example.org", "/es/"),
    ("block", "bad.test", None),
    ("allow", "tie.test", "/"),
    ("block", "tie.test", "/"),
    ("block", None, "/"),
    ("perhaps", "test", "/"),
]


@pytest.fixture
def judge(spark):
    def apply_rules(rows, rules=RULES, **kwargs):
        pages_df = table(spark, rows, "page_id long, url string, html string")
        return apply_url_rules(pages_df, create_rule_table(spark, rules), **kwargs)

    return apply_rules


def make_canonical_link(target):
    return f'<link rel="canonical" href="{target}">'


def test_longest_rule_matching_host_and_path_takes_precedence(judge):
    cases = {
        "HTTP://A.Example.ORG/es/X?q#f": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x#://É.bad.test/a\nb://c": ("É.bad.test", "/a\nb://c", "bad.test", "block"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
        "bad.test/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(None, url, None) for url in cases] * 2
    result_df = judge(rows).select("host", "path", "rule", "verdict")
    assert to_multiset(result_df) == to_multiset([*cases.values()] * 2)


def test_block_propagates_through_all_alias_types_without_python_udfs(
    spark, judge, written
):
    canonical_chain = [
        (n, f"http://hop.test/{n}", make_canonical_link(n + 1)) for n in range(6)
    ]
    pages = [
        *canonical_chain,
        (
            6,
            "https://www.hop.test/6/?utm_id=x",
            '<meta http-equiv=refresh content="0;url=/out">',
        ),
        (7, "http://other.test/", make_canonical_link("http://elsewhere.test/")),
    ]
    redirects = [
        ("http://www.hop.test/out", "http://bad.test/"),
        (None, "http://other.test/"),
    ]
    result_df = judge(
        pages, redirects=table(spark, redirects, "source string, target string")
    )
    expected = [
        *[(page_id, "block", "bad.test") for page_id in range(7)],
        (7, "allow", None),
    ]
    assert to_multiset(
        result_df.select("page_id", "verdict", "alias_rule")
    ) == to_multiset(expected)
    assert not any(
        re.search("Python|Pandas|Arrow", plan_of(df)) for df in [*written, result_df]
    )


def test_explicit_allow_stops_propagation_but_does_not_override_direct_block(judge):
    hosts = ["bad.test", "good.org", "unruled.test"]
    pages = [
        (n, f"http://{host}/", make_canonical_link("//hub.test/"))
        for n, host in enumerate(hosts)
    ]
    rows = judge(pages).orderBy("page_id").collect()
    assert [row.verdict for row in rows] == ["block", "allow", "allow"]


@pytest.mark.parametrize(
    ("conventional", "verdict"), [(True, "block"), (False, "allow")]
)
def test_conventional_aliases_can_be_disabled(judge, conventional, verdict):
    pages = [
        (1, "http://www.site.test/?b&a", None),
        (2, "http://m.site.test/index.html?a&b", None),
    ]
    result_df = judge(
        pages, [("block", "www.site.test", "/")], conventional_aliases=conventional
    )
    assert result_df.where("page_id = 2").first().verdict == verdict


def test_extracts_only_valid_canonical_and_refresh_references(spark):
    cases = {
        "<LINK\nHREF=/a?x&amp;y REL=Canonical>": ["/a?x&y"],
        "<link rel='alternate canonical' href=' /b '/><link rel=icon href=/canonical>": [
            "/b"
        ],
        "<meta content=\"5; URL='/c'\" http-equiv='Refresh'>": ["/c"],
        '<meta http-equiv="refresh" content="30"><link rel=canonical>': [],
        f"<!-- {make_canonical_link('/d')} --><script>'{make_canonical_link('/e')}'</script>{make_canonical_link('/f')}": [
            "/f"
        ],
        "<link <!--" * 100_000: [],
    }
    pages_df = table(spark, enumerate(cases), "id long, html string").orderBy("id")
    rows = pages_df.select(urls.extract_declared_references(col("html"))).collect()
    assert [references for (references,) in rows] == list(cases.values())


def test_reference_resolution_matches_urljoin(spark):
    base_url = "http://a.test/b/c/d?q"
    references = "g ./g/ /g //g.test/x ?y g?y#s #s . .. ../g ../../../g /./g g/../h https://b.test/c"
    df = table(spark, zip([*references.split(), "mailto:me"]), "reference string")
    address = urls.resolve_reference(
        col("reference"), urls.extract_address(lit(base_url))
    )
    resolved_urls = {
        ref: urldefrag(urljoin(base_url, ref)).url for ref in references.split()
    }
    expected = {ref: url.partition("://")[2] for ref, url in resolved_urls.items()}
    assert dict(df.select("reference", address).collect()) == expected | {
        "mailto:me": None
    }


def test_handles_empty_pages_and_empty_rules(judge):
    assert judge([]).isEmpty()
    assert judge([(1, "http://bad.test/", "")], rules=[]).first().verdict == "allow"
