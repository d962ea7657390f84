"""Classify URLs with allow/block rules, falling back to a model over host and path tokens.

Hostnames often concatenate words, as in "cheappillsnow". They are segmented using the Viterbi
algorithm and a corpus unigram model, then scored with multinomial naive Bayes. Word counts, rules
and weights stay in DataFrames, so they have no size limit. Each distinct host is processed once.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    log,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
)

from ticketloom.llm.batches import map_column
from ticketloom.llm.tables import LookupTable, store
from ticketloom.llm.text import ascii_lower, extract_letter_runs
from ticketloom.sources.scratch import release

ALLOW, BLOCK = "allow", "block"
MAX_WORD_LENGTH = 24
# An out-of-vocabulary word gets the probability of a word seen once, divided by this per letter.
UNKNOWN_LETTER_ODDS = 10

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Sum weights as decimals so that summation order cannot change a verdict.
_WEIGHT_TYPE = "decimal(18,9)"


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the `(host, path, verdict)` DataFrame for `classify_urls` from a short rule list."""
    rows = array([struct(*map(lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<host: string, path: string, verdict: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def count_words(
    df: DataFrame, text: Column | str, also: Sequence[str] = ()
) -> DataFrame:
    """Return `(word, count)` unigram counts, adding one occurrence for each word in `also`."""
    extra_df = df.sparkSession.range(1, numPartitions=1).select(lit(" ".join(also)))
    words = (
        df.select(text)
        .union(extra_df)
        .toDF("text")
        .select(explode(extract_letter_runs("text")))
    )
    return (
        words.toDF("word")
        .filter(length("word") <= MAX_WORD_LENGTH)
        .groupBy("word")
        .count()
    )


def segment(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the most likely segmentation of `name`, given unigram counts over `total` words."""
    log_total = math.log(total + 1)
    log_odds = math.log(UNKNOWN_LETTER_ODDS)

    def word_cost(word: str) -> float:
        return log_total + (
            -math.log(counts[word]) if word in counts else len(word) * log_odds
        )

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        starts = range(max(0, end - MAX_WORD_LENGTH), end)
        best.append(
            min(
                (best[start][0] + word_cost(name[start:end]), start) for start in starts
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _segment_hosts(hosts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment the letter runs of each distinct host into `host_words`.

    Substring counts are looked up with a join, so the model is never collected to the driver. Rows
    are keyed by a digest of the host to avoid repeating a long hostname for every substring.
    """
    total = word_counts.agg(F.sum("count")).first()[0] or 0
    hosts = hosts.withColumns(
        {"digest": unhex(md5("host")), "names": extract_letter_runs("host")}
    )
    lookahead_pattern = lit(rf"(?=(\p{{L}}{{1,{MAX_WORD_LENGTH}}}))")
    longest_match = explode(regexp_extract_all(lower("host"), lookahead_pattern, 1))
    substrings = (
        hosts.select("digest", longest_match.alias("letters"))
        .withColumn("length", explode(sequence(lit(1), length("letters"))))
        .select("digest", left("letters", "length").alias("word"))
    )
    matched = LookupTable(word_counts, ["word"]).joined_to(substrings)
    vocab = matched.groupBy("digest").agg(
        collect_set(struct("word", "count")).alias("known")
    )

    def segment_batch(rows: pa.Array) -> pa.Array:
        words = []
        for row in rows.to_pylist():
            counts = {entry["word"]: entry["count"] for entry in row["known"] or ()}
            words.append(
                [word for name in row["names"] for word in segment(name, counts, total)]
            )
        return pa.array(words, pa.list_(pa.string()))

    words = map_column(
        hosts.sparkSession, struct("names", "known"), segment_batch, "array<string>"
    )
    return hosts.join(vocab, "digest", "left").select("host", words.alias("host_words"))


def parse_urls(pages: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Parse URLs into a materialized table with `host`, `path`, `host_words` and `path_words`.

    The host runs from the first "://" to the next "/", "?" or "#" and is ASCII-lowercased. The path
    runs from there to "?" or "#". Both are empty if the URL is null or has no "://". `word_counts`
    is the materialized output of `count_words`. Each input row produces one output row regardless
    of `page_id`, and URLs are not truncated. Columns other than `page_id` and `url` are ignored.
    """
    url = coalesce("url", lit(""))
    host = ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = store(parsed.select("host").distinct(), "hosts")
    host_words = store(_segment_hosts(hosts, word_counts), "host-words")
    with_words = LookupTable(host_words, ["host"]).joined_to(parsed)
    urls = store(
        with_words.withColumn("path_words", extract_letter_runs("path")), "urls"
    )
    release(hosts, host_words)
    return urls


def _url_tokens() -> Column:
    """Combine host and path words, prefixing path words with "/" since their meaning may differ."""
    path_tokens = transform("path_words", lambda word: concat(lit("/"), word))
    return concat("host_words", path_tokens)


def host_contains_any(words: Sequence[str]) -> Column:
    """Return a weak label for unlabeled `parse_urls` rows: whether the host has any of `words`."""
    return arrays_overlap("host_words", lit(list(words)))


@dataclass(frozen=True)
class UrlModel:
    """Naive Bayes log odds of blocking: a prior and a materialized `(token, weight)` table."""

    prior: float
    weights: DataFrame


def fit_url_model(
    urls: DataFrame, is_blocked: Column, smoothing: float = 0.5
) -> UrlModel:
    """Fit a naive Bayes model on all `parse_urls` rows where `is_blocked` is not null.

    The smoothing pseudo-count is split in proportion to class size. An equal split would bias
    every rare token toward the minority class.
    """
    examples = urls.select(
        is_blocked.alias("blocked"), _url_tokens().alias("tokens")
    ).dropna()
    stats = examples.groupBy("blocked").agg(count("*"), F.sum(size("tokens"))).collect()
    n_rows, n_tokens = (
        {False: 1, True: 1} | {row[0]: row[i] + 1 for row in stats} for i in (1, 2)
    )

    def log_likelihood(label: bool) -> Column:
        frequency = count_if(col("blocked") == label) / n_tokens[label]
        return log(frequency + smoothing / sum(n_tokens.values()))

    weights = (
        examples.select("blocked", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            (log_likelihood(True) - log_likelihood(False))
            .cast(_WEIGHT_TYPE)
            .alias("weight")
        )
    )
    return UrlModel(
        math.log(n_rows[True] / n_rows[False]), store(weights, "url-weights")
    )


def _match_rules_to_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `rules` matching each host or its parent domains, highest precedence first."""
    rules = rules.select(
        ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    ).dropna()
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        [substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)]
    )
    candidates = hosts.withColumn("domain", explode(array_distinct(domains)))
    name = concat("domain", "prefix")
    rule = struct(length(name).alias("length"), "verdict", name.alias("name"), "prefix")
    matched = LookupTable(rules, ["domain"]).joined_to(candidates)
    return matched.groupBy("host").agg(
        sort_array(collect_set(rule), False).alias("rules")
    )


def classify_urls(urls: DataFrame, rules: DataFrame, model: UrlModel) -> DataFrame:
    """Classify each `parse_urls` row, returning its `rule`, `verdict` and `block_log_odds`.

    A rule `(host, path, verdict)` matches URLs on that host or its subdomains by path prefix. The
    longest match takes precedence, with ties resolved in favor of blocking. If no rule matches,
    the URL is blocked when its log odds are above 0; unknown tokens are ignored. Duplicate rows
    are preserved, and empty input returns an empty result.
    """
    host_rules = store(
        _match_rules_to_hosts(urls.select("host").distinct(), rules), "host-rules"
    )
    urls = urls.withColumn("digest", unhex(md5(concat("host", "path"))))
    distinct_urls = urls.select("digest", _url_tokens().alias("tokens")).distinct()
    tokens = distinct_urls.select("digest", explode("tokens").alias("token"))
    weighted = LookupTable(model.weights, ["token"]).joined_to(tokens)
    scores = store(
        weighted.groupBy("digest").agg(F.sum("weight").alias("evidence")), "evidence"
    )

    with_scores = LookupTable(scores, ["digest"]).joined_to(urls, "left")
    with_rules = LookupTable(host_rules, ["host"]).joined_to(with_scores, "left")
    rule = get(
        F.filter("rules", lambda rule: col("path").startswith(rule["prefix"])), 0
    )
    log_odds = coalesce(col("evidence").cast("double"), lit(0.0)) + model.prior
    return with_rules.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], when(log_odds > 0, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "host_words",
        log_odds.alias("block_log_odds"),
    )
