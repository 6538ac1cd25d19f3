"""URL filter: listed rules first, gradient-boosted trees for the rest.

Rules name a host and the start of a path. The trees learn from labelled urls to
tell others by their spelling; what a rule decides teaches them nothing, since
it need not show in the spelling. Everything is built from DataFrame expressions
and Spark's own trees.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.session import shared_dir

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
FEATURES = ["length", "host_length", "depth", "labels", "digit_share", "entropy", "parameters", "blocked_pieces", "allowed_pieces", "suffix_blocked", "suffix_seen"]
# Words that tell the two kinds apart, and what host names of both kinds are made
# of otherwise; the ready-made job learns from urls composed of them.
EXAMPLE_WORDS = {
    "block": [
        "casino", "poker", "jackpot", "slots", "bets", "betting", "lottery", "pills", "viagra", "steroids", "xxx", "camgirls", "escort", "adult",
        "payday", "warez", "torrent", "replica", "spam", "malware", "phishing",
    ],
    "allow": [
        "library", "museum", "weather", "recipes", "history", "garden", "university", "physics", "travel", "theatre", "books", "railway",
        "astronomy", "cooking", "school", "hospital", "orchestra", "news", "science", "music",
    ],
}
EXAMPLE_FILLERS = ["online", "best", "city", "open", "my", "world", "first", "daily", "24", "hub"]
# Names without any such word are harmless.
EXAMPLE_WORDS["allow"] += EXAMPLE_FILLERS
# Pieces of host names that are looked for, at most this many of each kind.
PIECE_LENGTHS = range(4, 10)
MOST_PIECES = 150
FOLDS = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``; a rule fits subdomains too."""
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((F.col("host") == name) | F.endswith("host", F.lit(f".{name}"))) & F.startswith("path", F.lit(f"/{start}"))

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in ordered), F.lit(None).cast("string"))


def telling_pieces(examples: DataFrame) -> dict[str, list[str]]:
    """Pieces of host names that occur in one kind of ``examples(host, label)`` at least four times as often as in the other.

    Of pieces that contain each other the commonest stays, then the longest,
    which is the whole word where no host has only a part of it.
    """
    name = F.regexp_extract("host", r"^(.*?)[^.]*\.[^.]*$", 1)
    places = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))

    def of_length(n: int) -> Column:
        return F.filter(F.transform(places, lambda i: F.substr(name, i, F.lit(n))), lambda piece: F.length(piece) == n)

    every = F.concat(*map(of_length, PIECE_LENGTHS))
    pieces = examples.select("label", F.explode(F.array_distinct(every)).alias("piece"))
    counts = pieces.where(F.col("piece").rlike("^[a-z0-9]+$")).groupBy("piece").agg(F.sum("label").alias("block"), F.sum(1 - F.col("label")).alias("allow"))
    found = {}
    for kind, other in (("block", "allow"), ("allow", "block")):
        telling = counts.where(F.col(kind) >= 4 * (F.col(other) + 1)).orderBy(F.desc(F.col(kind) - F.col(other)), F.desc(F.length("piece")), "piece")
        kept = found.setdefault(kind, [])
        for (piece,) in telling.select("piece").limit(20 * MOST_PIECES).collect():
            if len(kept) < MOST_PIECES and not any(piece in k or k in piece for k in kept):
                kept.append(piece)
    return found


def with_lexical_features(urls: DataFrame, pieces: dict[str, list[str]]) -> DataFrame:
    """Add the features that depend on a url's spelling alone; a null url counts as empty."""
    def occurring(kind: str) -> Column:
        return F.regexp_count("host", F.lit(f"(?=({'|'.join(pieces[kind])}))")).cast("double") if pieces[kind] else F.lit(0.0)

    text = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size)
    return urls.withColumns({
        "length": F.length(text).cast("double"),
        "host_length": F.length("host").cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
        "labels": F.size(F.split("host", r"\.")).cast("double"),
        "digit_share": F.length(F.regexp_replace(text, "[^0-9]", "")) / size,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": F.when(F.instr(text, "?") > 0, F.size(F.split(F.regexp_extract(text, r"\?([^#]*)", 1), "&"))).otherwise(0).cast("double"),
        "blocked_pieces": occurring("block"), "allowed_pieces": occurring("allow"),
        "suffix": F.substring_index("host", ".", -2),
    })


def example_urls(spark: SparkSession) -> DataFrame:
    """Labelled urls ``url, label`` that differ only in the words that make them harmful or harmless."""
    def each(*values: str) -> Column:
        return F.explode(F.array(*map(F.lit, values)))

    named = reduce(DataFrame.union, (spark.range(1).select(F.lit(label).alias("label"), each(*names).alias("name")) for label, names in EXAMPLE_WORDS.items()))
    named = named.withColumn("filler", each(*EXAMPLE_FILLERS)).withColumn("joint", each("", "-"))
    named = named.withColumn("name", F.explode(F.array(F.concat("name", "joint", "filler"), F.concat("filler", "joint", "name"))))
    parts = {
        "start": ("http://", "https://www."), "end": (".example.com", ".example.net", ".example.org"),
        "rest": ("", "/de/4033.html", "/es/52?page=2&ref=x"),
    }
    for part, values in parts.items():
        named = named.withColumn(part, each(*values))
    return named.select(F.concat("start", "name", "end", "rest").alias("url"), "label")


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES, labelled: DataFrame | None = None, max_labelled: int = 10_000, trees: int = 10, depth: int = 3) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages(page_id, url)``.

    The trees learn from ``labelled(url, label)``, with labels ``block`` and
    ``allow``: of each at most half of ``max_labelled`` urls, chosen by a hash.
    Without both kinds there is nothing to learn, and urls without a rule are
    allowed.
    """
    judged = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    judged = judged.withColumn("rule", matching_rule(rules))
    by_rule = reduce(lambda found, r: found.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))
    judged = judged.withColumn("by_rule", by_rule)
    only_rules = judged.select("page_id", "host", "path", "rule", F.coalesce("by_rule", F.lit("allow")).alias("verdict"))
    if labelled is None:
        return only_rules
    shared_dir(pages.sparkSession)
    known = labelled.where("url is not null").select("url", "label").distinct()
    block, allow = (known.where(F.col("label") == label).orderBy(F.xxhash64("url"), "url").limit(max_labelled // 2) for label in ("block", "allow"))
    examples = block.union(allow).select("url", (F.col("label") == "block").cast("double").alias("label"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    examples = examples.withColumn("fold", F.pmod(F.xxhash64("host"), F.lit(FOLDS))).checkpoint()
    if examples.select("label").distinct().count() < 2:
        return only_rules
    # The trees learn from other hosts than the pieces, which would give their labels away.
    pieces = telling_pieces(examples.where("fold < 2"))
    examples = with_lexical_features(examples.where("fold >= 2"), pieces)

    overall = examples.agg(F.avg("label")).first()[0]
    totals = examples.groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count(F.lit(1)).alias("seen"))
    own = examples.groupBy("suffix", "fold").agg(F.sum("label").alias("own_blocked"), F.count(F.lit(1)).alias("own_seen"))
    # An example's own fold is left out of the figures on its suffix, which would give its label away.
    others = own.join(totals, "suffix").select("suffix", "fold", (F.col("blocked") - F.col("own_blocked")).alias("blocked"), (F.col("seen") - F.col("own_seen")).alias("seen"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")

    def features(urls: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
        found = urls.join(F.broadcast(counts), keys, "left")
        share = F.when(F.col("seen") > 0, F.col("blocked") / F.col("seen")).otherwise(overall)
        return assemble.transform(found.withColumns({"suffix_blocked": share, "suffix_seen": F.log1p(F.coalesce("seen", F.lit(0)))}))

    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(features(examples, others, ["suffix", "fold"]).select("features", "label"))
    scored = model.transform(features(with_lexical_features(judged, pieces), totals, ["suffix"]))
    learned = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("by_rule", learned).alias("verdict"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every url of the pages table, by RULES and trees that learned from ``example_urls``."""
    return filter_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), labelled=example_urls(spark))
