"""URL filtering by explicit rules, falling back to naive Bayes over host and path words.

Names such as ``bestcasinobonus`` are segmented into words by a unigram model of the crawl's text.
The lexicon, model and rules are all joined as DataFrames, so none of them has a size limit.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.llm.corpus import prepare_for_skew_join, stored
from apptrail.llm.segmentation import segment_names

# Seed words for gambling, adult, drug, advertising and spam sites, to bootstrap training labels.
UNWANTED_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "jackpot",
    "lottery",
    "payday",
    "pills",
    "poker",
    "porn",
    "slots",
    "spam",
    "viagra",
    "warez",
    "xxx",
)
# Minimum relative frequency assumed for a seed word, so that segmentation splits names around it.
SEED_WORD_FRACTION = 1e-4
SMOOTHING = 0.1

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_LETTERS_PATTERN = r"\p{L}+"
_HTML_TAG_PATTERN = r"<[^<>]*>"


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path, both empty if the URL is null or lacks ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def build_page_lexicon(
    pages: DataFrame, seed_words: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Return ``word`` and ``count`` for the visible text in ``html``, plus seed word pseudocounts."""
    words = pages.select(F.explode(_extract_visible_words()).alias("word"))
    word_counts = stored(words.groupBy("word").count(), "lexicon")
    pseudocount = 1 + int(
        SEED_WORD_FRACTION * (word_counts.agg(F.sum("count")).first()[0] or 0)
    )
    seed_counts = pages.sparkSession.createDataFrame(
        [(w, pseudocount) for w in seed_words], word_counts.schema
    )
    return (
        word_counts.union(seed_counts)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def label_pages_by_text(
    pages: DataFrame, seed_words: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Return ``url`` and ``blocked`` for each page with a host and ``html``, based on site text.

    A site is blocked if more than half of its pages contain a seed word, so occasional mentions are
    ignored. Labels do not depend on URL words, so the model learns which words such sites use in
    their names.
    """
    host, _ = split_url(F.col("url"))
    has_seed_word = F.exists(
        _extract_visible_words(), lambda word: word.isin(*seed_words)
    )
    page_flags = pages.filter("html IS NOT NULL").select(
        "url", host.alias("host"), has_seed_word.alias("shows")
    )
    page_flags = stored(page_flags.filter("host != ''"), "page-evidence")
    host_labels = page_flags.groupBy("host").agg(
        F.expr("2 * count_if(shows) > count(*) AS blocked")
    )
    return page_flags.join(prepare_for_skew_join(host_labels), "host").select(
        "url", "blocked"
    )


def filter_urls(
    pages: DataFrame,
    lexicon: DataFrame,
    rules: DataFrame,
    examples: DataFrame | None = None,
    seed_words: Sequence[str] = UNWANTED_WORDS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``block_probability`` and ``host_words``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains by
    path prefix. The longest match takes precedence, and ties resolve to ``block``. Unmatched URLs
    are classified by the model, which is trained on ``examples`` (``url`` and ``blocked``). Without
    examples it is trained on all page URLs, labelled as blocked if they contain a seed word.

    All rows are kept, including duplicates, and existing columns with the added names are replaced.
    A null URL has no words and is allowed. If the training data has only one class, the model
    allows everything. URLs and pages may be of any length, and empty input returns no rows.
    """
    host, path = split_url(F.col("url"))
    pages = pages.drop("rule", "verdict", "block_probability", "host_words")
    pages = pages.withColumns({"host": host, "path": path})
    urls = pages.select("host", "path")
    if examples is not None:
        examples = examples.select(host.alias("host"), path.alias("path"), "blocked")
        urls = urls.union(examples.drop("blocked"))
    urls = stored(urls.distinct(), "urls")
    tokens = stored(_tokenize_urls(urls, stored(lexicon, "lexicon")), "url-tokens")
    if examples is None:
        is_seed_word = F.col("word").isin(*seed_words)
        examples = tokens.groupBy("host", "path").agg(
            F.bool_or(is_seed_word).alias("blocked")
        )
    scores = _score_with_naive_bayes(
        tokens, examples.filter("blocked IS NOT NULL").distinct()
    )
    classified_urls = urls.join(scores, ["host", "path"], "left")
    classified_urls = classified_urls.join(
        _match_longest_rules(urls, rules), ["host", "path"], "left"
    )
    probability = F.coalesce("block_probability", F.lit(0.0))
    classified_urls = classified_urls.select(
        "host",
        "path",
        "rule",
        F.coalesce(
            "verdict", F.when(probability > 0.5, "block").otherwise("allow")
        ).alias("verdict"),
        probability.alias("block_probability"),
        F.coalesce("host_words", F.array().cast("array<string>")).alias("host_words"),
    )
    return pages.join(prepare_for_skew_join(classified_urls), ["host", "path"])


def _extract_letter_runs(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_LETTERS_PATTERN), 0)


def _extract_visible_words() -> Column:
    return _extract_letter_runs(
        F.lower(F.regexp_replace("html", _HTML_TAG_PATTERN, " "))
    )


def _tokenize_urls(urls: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per ``word`` of each host and path, with position ``(in_host, run, index)``."""
    url_parts = urls.selectExpr(
        "host", "path", "stack(2, true, host, false, path) AS (in_host, side)"
    )
    letter_runs = F.posexplode(_extract_letter_runs(F.lower("side"))).alias(
        "run", "name"
    )
    names = url_parts.select("host", "path", "in_host", letter_runs)
    return names.join(segment_names(names, lexicon), "name").select(
        "host", "path", "in_host", "run", F.posexplode("words").alias("index", "word")
    )


def _score_with_naive_bayes(tokens: DataFrame, examples: DataFrame) -> DataFrame:
    """Fit multinomial naive Bayes and score every host and path.

    Hosts are weighted equally, so a host with a third of all pages does not dominate the fit.
    """
    host_weights = examples.groupBy("host").agg((1 / F.count("*")).alias("weight"))
    examples = stored(
        examples.join(prepare_for_skew_join(host_weights), "host"), "url-examples"
    )
    class_weight_sums = [
        F.coalesce(
            F.sum(F.when(F.col("blocked") == blocked, F.col("weight"))), F.lit(0.0)
        ).alias(name)
        for name, blocked in (("bad", True), ("good", False))
    ]
    word_counts = (
        tokens.join(examples, ["host", "path"]).groupBy("word").agg(*class_weight_sums)
    )
    word_counts = stored(word_counts, "url-word-counts")
    n_bad_hosts, n_good_hosts = examples.agg(*class_weight_sums).first()
    n_bad_words, n_good_words, vocab_size = word_counts.agg(
        F.sum("bad"), F.sum("good"), F.count("*")
    ).first()
    probability, word_weight = F.lit(0.0), F.lit(0.0)
    if n_bad_words and n_good_words:
        bad_log_likelihood, good_log_likelihood = (
            F.log((F.col(name) + SMOOTHING) / (total + SMOOTHING * vocab_size))
            for name, total in (("bad", n_bad_words), ("good", n_good_words))
        )
        word_weight = bad_log_likelihood - good_log_likelihood
        log_odds = F.coalesce(F.sum("weight"), F.lit(0.0)) + log(
            n_bad_hosts / n_good_hosts
        )
        probability = F.round((1 + F.tanh(log_odds / 2)) / 2, 9)
    sorted_host_tokens = F.sort_array(
        F.collect_list(F.when(F.col("in_host"), F.struct("run", "index", "word")))
    )
    weighted_tokens = tokens.join(
        word_counts.select("word", word_weight.alias("weight")), "word", "left"
    )
    return weighted_tokens.groupBy("host", "path").agg(
        probability.alias("block_probability"),
        sorted_host_tokens["word"].alias("host_words"),
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each host and path with a match."""
    rules = rules.filter("host IS NOT NULL AND verdict IS NOT NULL").selectExpr(
        "host AS domain", "coalesce(path, '') AS prefix", "verdict"
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    host_suffixes = f"array_distinct(transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n)))"
    domain_matches = urls.selectExpr("*", f"explode({host_suffixes}) AS domain").join(
        rules, "domain"
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(F.length(rule), "verdict", rule.alias("rule"))
    best_matches = (
        domain_matches.filter("startswith(path, prefix)")
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
    )
    return best_matches.select("host", "path", "best.rule", "best.verdict")
