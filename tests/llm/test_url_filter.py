import random
import re
from urllib.parse import unquote, urljoin

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellsieve.llm import queries, url_filter
from cellsieve.llm.globs import GlobAutomaton
from tests.helpers import get_executed_plan, read_table_rows
from tests.llm.corpus import ASCII_LOWER, EDGE_CASE_TEXTS, collect_by_id

GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "b*": "b[^/]*",
    "b**": "b.*",
    r"\*": r"\*",
}


def plain_judgement(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.translate(ASCII_LOWER), slash + path
    matching_rules = [
        rule
        for rule in queries.SITE_RULES
        if f".{host}".endswith("." + rule.split("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, max(matching_rules, key=len, default=None)


def create_urls_df(spark, urls):
    return spark.createDataFrame(pa.table({"url": pa.array(urls, pa.string())}))


@settings(max_examples=300, deadline=None)
@given(
    patterns=st.lists(
        st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=5), max_size=40
    ),
    texts=st.lists(st.text("abé/*😀", max_size=6), max_size=20),
    padding=st.integers(0, 70),
)
def test_glob_automaton_matches_equivalent_regexes(patterns, texts, padding):
    globs = ["x" * padding + "".join(symbols) for symbols in patterns]
    regexes = [
        "".join(GLOB_TO_REGEX[symbol] for symbol in symbols) for symbols in patterns
    ]
    padded_texts = pa.array(["x" * padding + text for text in texts], pa.string())
    assert GlobAutomaton(globs).first_match(padded_texts).to_pylist() == [
        next((i for i, regex in enumerate(regexes) if re.fullmatch(regex, text)), None)
        for text in texts
    ]


def test_glob_automaton_handles_thousands_of_patterns():
    automaton = GlobAutomaton([f"*.site{i}.example/**" for i in range(3000)])
    texts = [f"www.site{i}.example/a/b" for i in range(0, 3500, 25)]
    assert automaton.first_match(pa.array(texts)).to_pylist() == [
        *range(0, 3000, 25),
        *[None] * 20,
    ]


def test_site_rules_handle_edge_case_urls(spark):
    urls = [
        *EDGE_CASE_TEXTS,
        *[
            "http://NET/",
            "http://net",
            "http://a.net?x=/",
            "http://planet/",
            "://.net/",
            "net/",
        ],
        *["x://Example.NET/en/", "x://a.example.net/EN/", "x://myexample.net/en/"],
        "x://É.org/fr/#",
        *[
            "x://a.com/b.net/",
            "x://a.net:80/",
            "x://u@b.net/\n",
            "a?b://c.org/fr/?d://e.net/",
        ],
        *["x://example.com/de/" + "long/" * 20_000, "x://example.com/de"] * 2,
    ]
    pages_df = create_urls_df(spark, urls).withColumns(
        {"host": F.lit(1), "judged": F.lit(2)}
    )
    rows = url_filter.with_verdicts(pages_df, queries.SITE_RULES).collect()
    assert [(row.host, row.path, row.rule) for row in rows] == list(
        map(plain_judgement, urls)
    )
    assert all(row.verdict == queries.SITE_RULES.get(row.rule, "allow") for row in rows)
    assert {row.judged for row in rows} == {2}


def test_urls_are_canonicalized_before_glob_matching(spark):
    cases = {
        "https://u:p@Shop.Example.:8080/a/..//./%4Cogin?next=1": "shop.example/login",
        "http://a.example": "a.example/",
        "http://a.example/b+c/%zz/": "a.example/b+c/%zz/",
        "http://casino.org/fr/": "casino.org/fr/",
        "http://casino.org/en/": "casino.org/en/",
        None: "/",
    }
    pages_df = create_urls_df(spark, list(cases))
    canonical_rows = pages_df.select(url_filter.canonical_url(F.col("url"))).collect()
    assert [row[0] for row in canonical_rows] == list(cases.values())
    allowed_rows = url_filter.drop_blocked(pages_df, queries.SITE_RULES).collect()
    assert [row.url for row in allowed_rows] == [*list(cases)[1:4], None]


def test_percent_encoding_does_not_bypass_glob_rules(spark):
    cases = {
        "http://a.example/%zz/../%6Cogin": "**/login",
        "http://a.example/100%/cart": "**/cart",
        "http://%63asino.example/": "*casino*/**",
        "http://a.xxx%2E:80/": "*.xxx/**",
        "http://a.example%2F.casino.example/": "*casino*/**",
        "http://a.example/%256Cogin": None,
    }
    rows = url_filter.with_verdicts(create_urls_df(spark, list(cases)), {}).collect()
    assert {row.url: row.glob for row in rows} == cases


def test_dot_segment_resolution_matches_urljoin(spark):
    rng = random.Random(1)
    segments = ["a", "b", ".", "..", "...", "..a", "%2e%2E", "%2e"]
    paths = [
        "/".join(rng.choices(segments, k=rng.randint(1, 7))) + "/" * (i % 2)
        for i in range(2000)
    ]
    pages_df = create_urls_df(spark, [f"http://h/{path}" for path in paths])
    actual = [
        row[0]
        for row in pages_df.select(url_filter.canonical_url(F.col("url"))).collect()
    ]
    assert actual == [
        urljoin("http://h/", unquote(path)).removeprefix("http://") for path in paths
    ]


def test_globs_match_paths_with_a_million_segments(spark):
    base_url = "http://a.example/" + "x/" * 500_000
    pages_df = create_urls_df(
        spark,
        [f"{base_url}wp-admin/{'../' * 500_001}login", f"{base_url}../a.exe", base_url],
    )
    rows = url_filter.with_verdicts(pages_df, {}).select("glob").collect()
    assert [row.glob for row in rows] == ["**/login", "**.exe", None]


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    assert (
        url_filter.drop_blocked(
            create_urls_df(spark, ["x://a/"]), {}, {}, url_filter.BLOCK
        ).count()
        == 0
    )
    assert (
        url_filter.with_verdicts(
            create_urls_df(spark, []), queries.SITE_RULES
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="allow or block"):
        url_filter.with_verdicts(create_urls_df(spark, []), {"net/": "perhaps"})


def test_url_verdicts_match_reference_without_shuffling_or_reading_html(
    spark, large_dir
):
    verdicts_df = queries.url_verdicts(spark, large_dir)
    rows_by_id = collect_by_id(verdicts_df)
    for page in read_table_rows(large_dir, "pages"):
        host, path, rule = plain_judgement(page["url"])
        fallback_verdict = (
            "block" if re.search("casino|pills|porn|spam", host) else "allow"
        )
        expected = (host, path, rule, queries.SITE_RULES.get(rule, fallback_verdict))
        assert rows_by_id.pop(page["page_id"])[1:5] == expected
    assert not rows_by_id and not re.search(
        "Exchange|html", get_executed_plan(verdicts_df)
    )
