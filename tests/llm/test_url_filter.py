"""Tests for word segmentation, the URL classifier and URL rules. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import exp, log

import pytest
from hypothesis import given
from hypothesis import strategies as st

from apptrail.llm.reports import URL_RULES, url_verdicts
from apptrail.llm.segmentation import UNKNOWN_CHAR_COST, segment_names, viterbi
from apptrail.llm.url_filter import (
    SMOOTHING,
    UNWANTED_WORDS,
    label_pages_by_text,
    filter_urls,
    build_page_lexicon,
)
from tests.llm.made_up_texts import frame, read_table_rows

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"
BENIGN_WORDS = [
    "garden",
    "news",
    "school",
    "recipes",
    "travel",
    "library",
    "city",
    "daily",
]
SPAM_WORDS = ["casino", "bonus", "poker", "cheap", "pills", "jackpot"]


def _match_url_rule(url: str | None) -> tuple:
    host, path = re.search(r"://([^/?#]*)([^?#]*)", (url or "") + "#://").groups()
    host = host.encode().lower().decode()
    matches = [
        (h + p, v)
        for h, p, v in URL_RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda rule: len(rule[0]), default=(None, None)),
    )


@pytest.fixture(scope="module")
def lexicon(spark):
    html = f"<p class='hidden'>{' '.join((BENIGN_WORDS + SPAM_WORDS + ['example']) * 20).title()}</p>"
    return build_page_lexicon(spark.createDataFrame([(html,), (None,)], "html string"))


@given(st.text("abc", max_size=8))
def test_viterbi_finds_minimum_cost_segmentation(name):
    counts = {"a": 5, "ab": 40, "bc": 30, "abc": 1, "cab": 20}

    def cost(words: list[str]) -> float:
        return sum(
            (
                log(100 / counts[w])
                if w in counts
                else log(100) + UNKNOWN_CHAR_COST * len(w)
            )
            for w in words
        )

    def list_splits(text: str) -> list[list[str]]:
        return [
            [text[:n], *tail]
            for n in range(1, len(text) + 1)
            for tail in list_splits(text[n:])
        ] or [[]]

    words = viterbi(name, counts, 100)
    assert "".join(words) == name and cost(words) == pytest.approx(
        min(map(cost, list_splits(name)))
    )


def test_segmentation_has_no_word_length_limit(spark):
    long_word = "donaudampfschifffahrtsgesellschaft"
    unknown = "q" * 60
    lexicon = build_page_lexicon(
        frame(spark, [(f"<p>{long_word} news</p>",)], "html string")
    )
    names_df = frame(spark, [(f"{long_word}news{unknown}",)], "name string")
    assert segment_names(names_df, lexicon).first().words == [
        long_word,
        "news",
        unknown,
    ]


@pytest.mark.parametrize("is_labelled", [True, False])
def test_classifies_unseen_hosts_by_segmented_words(spark, lexicon, is_labelled):
    rng = random.Random(0)
    names = sorted(
        {
            tuple(rng.sample(SPAM_WORDS if n % 3 == 0 else BENIGN_WORDS, 3))
            for n in range(300)
        }
    )
    rng.shuffle(names)
    urls = [
        (f"http://{''.join(words)}.example/{words[0]}/7", words[0] in SPAM_WORDS)
        for words in names
    ]
    train_df = (
        spark.createDataFrame(urls[60:], "url string, blocked boolean")
        if is_labelled
        else None
    )
    pages_df = frame(
        spark, [(n, url) for n, (url, _) in enumerate(urls[:60])], PAGES_SCHEMA
    )
    result = filter_urls(
        pages_df, lexicon, spark.createDataFrame([], RULES_SCHEMA), train_df
    ).collect()
    assert len(result) == 60
    for row in result:
        assert row.host_words == [*names[row.page_id], "example"]
        assert (row.verdict == "block") == urls[row.page_id][1]


def _naive_bayes(examples: list[tuple[list[str], bool]], words: list[str]) -> float:
    word_counts = [
        Counter(w for doc, label in examples if label == cls for w in doc)
        for cls in (0, 1)
    ]
    vocabulary = word_counts[0] | word_counts[1]
    allow_score, block_score = (
        log(sum(label == cls for _, label in examples))
        + sum(
            log(
                (counts[word] + SMOOTHING)
                / (counts.total() + SMOOTHING * len(vocabulary))
            )
            for word in words
            if word in vocabulary
        )
        for cls, counts in enumerate(word_counts)
    )
    return 1 / (1 + exp(allow_score - block_score))


def test_learns_unlisted_spam_words_from_sites_labelled_by_text(spark):
    rng = random.Random(1)
    spam_words = ["lucky", "spin", "bonus", "royal", "wheel", "golden"]
    assert not set(spam_words) & set(UNWANTED_WORDS)
    names = sorted(
        {
            tuple(rng.sample(spam_words if n % 3 == 0 else BENIGN_WORDS, 3))
            for n in range(150)
        }
    )
    rng.shuffle(names)
    unseen, crawled = names[:30], names[30:]
    rows = [
        (
            f"http://{''.join(n)}.example/",
            f"<p>{' '.join(n)} {'casino' * (n[0] in spam_words)}</p>",
        )
        for n in crawled
    ]
    crawl_df = frame(spark, rows, "url string, html string")
    mixed = [("lucky", "garden"), ("spin", "news", "city")]
    urls = [(i, f"http://{''.join(n)}.example/") for i, n in enumerate(unseen + mixed)]
    empty_rules_df = spark.createDataFrame([], RULES_SCHEMA)
    result_df = filter_urls(
        frame(spark, urls, PAGES_SCHEMA),
        build_page_lexicon(crawl_df),
        empty_rules_df,
        label_pages_by_text(crawl_df),
    )
    examples = [([*n, "example"], n[0] in spam_words) for n in crawled]
    for row, name in zip(
        result_df.orderBy("page_id").collect(), unseen + mixed, strict=True
    ):
        expected = _naive_bayes(examples, [*name, "example"])
        assert row.block_probability == pytest.approx(expected, abs=1e-8)
        assert name in mixed or (row.verdict == "block") == (name[0] in spam_words)


def test_labels_sites_by_majority_vote_on_visible_text(spark):
    rows = [
        ("http://news.example/1", "<p>A casino opened</p>"),
        ("http://news.example/2", "<p class='poker'>A better alphabet</p>"),
        ("http://spin.example/1", "<b>JACKPOT</b>"),
        ("http://spin.example/2", None),
        (None, "casino"),
    ]
    labels = dict(
        label_pages_by_text(frame(spark, rows, "url string, html string")).collect()
    )
    assert labels == {rows[0][0]: False, rows[1][0]: False, rows[2][0]: True}


def test_applies_longest_matching_rule_and_preserves_edge_case_rows(spark, lexicon):
    urls = [
        None,
        "",
        "no scheme",
        "http://",
        "http://casino.com",
        "HTTP://WWW.Example.COM/en/a?b#c",
        "http://a.www.example.com/en/",
        "http://notexample.com/en/",
        "http://example.com/EN/",
        "http://x.example.com/en/x",
        "ftp://É.net/fr/\nx://y",
        "http://a.com:80/",
        "http://a.net?/es/",
        f"http://{'a.' * 5000}net/es/{'z' * 5000}",
        "http://net/es/",
        "http://net/es/",
    ]
    pages_df = frame(spark, [(None, url) for url in urls], PAGES_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS verdict"
    )
    result = filter_urls(
        pages_df, lexicon, spark.createDataFrame(list(URL_RULES), RULES_SCHEMA)
    ).collect()
    assert sorted(row.url or "" for row in result) == sorted(url or "" for url in urls)
    for row in result:
        assert (
            row.host,
            row.path,
            row.rule,
            row.rule and row.verdict,
        ) == _match_url_rule(row.url)
        assert row.host or row.verdict == "allow"


def test_empty_input_returns_no_rows(spark, lexicon):
    assert filter_urls(
        frame(spark, [], PAGES_SCHEMA), lexicon, spark.createDataFrame([], RULES_SCHEMA)
    ).isEmpty()


def test_url_verdicts_match_reference_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.1"
    result = url_verdicts(spark, str(data_dir)).collect()
    assert {
        r.page_id: (r.host, r.path, r.rule, r.rule and r.verdict) for r in result
    } == {
        page_id: _match_url_rule(url)
        for page_id, url in read_table_rows(data_dir, "pages", "page_id", "url")
    }
    host_votes = Counter()
    for url, html in read_table_rows(data_dir, "pages", "url", "html"):
        words = re.findall(r"[^\W\d_]+", re.sub("<[^<>]*>", " ", html).lower())
        host_votes[_match_url_rule(url)[0]] += (
            -1 if set(words).isdisjoint(UNWANTED_WORDS) else 1
        )
    assert max(host_votes.values()) > 0
    for row in result:
        assert (row.block_probability > 0.5) == (host_votes[row.host] > 0)
