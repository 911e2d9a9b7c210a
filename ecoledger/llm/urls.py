"""URL filter: a list of hosts and paths first, gradient-boosted trees for the rest.

The trees see only the form of a URL: lengths, depth, shares of digits,
entropy, parameters, and statistics of its suffix. They learn from the URLs that
the list decides.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import LOWER, UPPER, stored

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
         "com/de/": "block"}
FEATURES = ("url_length", "host_length", "path_length", "depth", "host_labels", "digit_ratio", "hyphens", "entropy",
            "parameters", "fragment", "secure", "suffix_share", "suffix_url_length", "suffix_digit_ratio")


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``; both are empty for a null URL or one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract("url", parts, 1), UPPER, LOWER)
    return (pages.withColumn("host", F.coalesce(host, F.lit("")))
            .withColumn("path", F.coalesce(F.regexp_extract("url", parts, 2), F.lit(""))))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it, and whose path begins the URL's."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + host) & F.col("path").startswith(slash + path)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    """Bits per character, from the counts of the distinct characters."""
    chars = F.split(text, "")
    total = F.length(text)
    shares = F.transform(F.array_distinct(chars),
                         lambda c: (total - F.length(F.replace(text, c, F.lit("")))) / total)
    bits = F.aggregate(shares, F.lit(0.0), lambda acc, p: acc - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return F.when(total > 0, bits).otherwise(0.0)


def with_lexical_features(urls: DataFrame) -> DataFrame:
    """Add the columns ``FEATURES`` to rows with url, host and path."""
    url = F.coalesce("url", F.lit(""))
    digits = F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    own = (urls.withColumn("url_length", F.length(url)).withColumn("host_length", F.length("host"))
           .withColumn("path_length", F.length("path"))
           .withColumn("depth", F.regexp_count("path", F.lit("/[^/]+")))
           .withColumn("host_labels", F.regexp_count("host", F.lit(r"[^.]+")))
           .withColumn("digit_ratio", digits).withColumn("hyphens", F.regexp_count(url, F.lit("-")))
           .withColumn("entropy", _entropy(url)).withColumn("parameters", F.regexp_count(query, F.lit("[^&]+")))
           .withColumn("fragment", F.contains(url, F.lit("#")).cast("int"))
           .withColumn("secure", F.startswith(F.lower(url), F.lit("https:")).cast("int"))
           .withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1)))
    suffixes = own.groupBy("suffix").agg(F.count("*").alias("urls"), F.avg("url_length").alias("suffix_url_length"),
                                         F.avg("digit_ratio").alias("suffix_digit_ratio"))
    total = urls.count()
    suffixes = stored(suffixes.withColumn("suffix_share", F.col("urls") / total).drop("urls"), "url-suffixes")
    return own.join(suffixes, "suffix", "left")


def judge_urls(pages: DataFrame, rules: dict[str, str], sample: int = 20_000, trees: int = 12) -> DataFrame:
    """Add host, path, ``rule`` and ``verdict`` (allow or block) to rows with a ``url``.

    A rule decides where one fits. Elsewhere the trees do, trained on up to
    ``sample`` of the distinct URLs that rules decide, chosen by hash and as many
    of either verdict at most. Where these show one verdict only, it holds for
    all other URLs; with none at all, they are allowed.
    """
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    row = F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row")  # keeps the input's columns apart from the features
    matched = (with_url_parts(pages.select("url", row)).withColumn("rule", matching_rule(rules))
               .withColumn("ruled", F.try_element_at(verdicts, F.col("rule"))))
    kinds = [row["ruled"] for row in matched.where("rule IS NOT NULL").select("ruled").distinct().collect()]
    result = ["_row.*", "host", "path", "rule"]
    if len(kinds) < 2:
        other = F.lit(kinds[0] if kinds else "allow")
        return matched.select(*result, F.coalesce("ruled", other).alias("verdict"))

    data = with_lexical_features(matched)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    labelled = data.where("ruled IS NOT NULL")
    examples = labelled.select("url", *FEATURES, (F.col("ruled") == "block").cast("double").alias("label"))
    halves = [examples.where(F.col("label") == label).dropDuplicates(["url"]).orderBy(F.xxhash64("url"), "url")
              .limit(sample // 2) for label in (0, 1)]
    chosen = stored(halves[0].unionByName(halves[1]).drop("url"), "labelled-urls")
    model = GBTClassifier(maxIter=trees, maxDepth=4, seed=1).fit(assembler.transform(chosen))
    judged = model.transform(assembler.transform(data))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select(*result, F.coalesce("ruled", learned).alias("verdict"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
