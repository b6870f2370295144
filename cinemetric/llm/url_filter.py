"""URL filter: rules for hosts and paths first, then a classifier.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.  Everything runs as
DataFrame operations inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NGRAM_CHARS = 4
NGRAM_BUCKETS = 1 << 15
# Probability from which a URL is blocked.  One that resembles no example gets
# about a half.
BLOCK_FROM = 0.8

# (rule, verdict): a host with its subdomains, and the start of the path.
RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block")]

# Invented examples of hosts and paths to block: gambling, pills, adult sites,
# advertising and tracking, pirated files, quick money.
BLOCKED_URLS = """
casino-royal.test/play casino-palace.test/de/bonus big-casino.test/en/slots online-casino.test/fr vegas-casino.test/win
football-bets.test/en/today sports-bets.test/odds best-bets.test/de/live bets-online.test/fr/123 poker-room.test/en/table
win-poker.test/bonus slots-win.test/free jackpot-win.test/en sleeping-pills.test/en/order diet-pills.test/buy
pills-online.test/de/shop cheap-meds.test/fr/order buy-viagra.test/pills cheap-pharmacy.test/en xxx-videos.test/en/hot
adult-cams.test/live hot-porn.test/video sex-chat.test/de ads-network.test/en/click ads-server.test/banner
track-clicks.test/pixel ad-tracker.test/fr/click banner-ads.test/en free-torrents.test/movie cracked-games.test/download
warez-download.test/en quick-loans.test/apply payday-loans.test/de/now easy-money.test/en/rich crypto-profit.test/win
free-prize.test/claim cheap-watches.test/replica replica-bags.test/fr/shop spam-offers.test/en/deal hot-deals-win.test/now
""".split()
# Invented examples of hosts and paths to allow.
ALLOWED_URLS = """
www.cityherald.test/en/2041 news.morningpost.test/de/politik/88 blog.gardener.test/en/roses.html library.stateuni.test/fr/17
www.mountainclub.test/routes/5 docs.opencompiler.test/en/guide m.weatherwatch.test/de/heute recipes.kitchen.test/fr/soupe
museum.oldtown.test/en/1290 www.theatre.test/es/programa blog.thornton.test/en/7817 physics.institute.test/papers/33
m.thedaily.test/en/8423/ www.railways.test/de/fahrplan history.archive.test/en/5462.html blog.anderson.test/fr/4163
www.childrenshospital.test/en/team forum.woodwork.test/de/5989 encyclopedia.test/es/4063 www.nationalpark.test/en/trails
m.chronicle.test/fr/7376 school.riverside.test/en/news blog.station.test/en/6137 www.courthouse.test/de/urteile/873
observatory.test/en/1373 poetry.review.test/fr/8798 www.farmers.test/en/market/7400 m.orchestra.test/de/4200
carpentry.test/en/22 www.lighthouse.test/en/9 www.vineyard.test/de/310 blog.astronomy.test/fr/64 m.translation.test/es/12
harbour.test/en/405 www.printing.test/en/77 weaving.test/de/190 m.beekeeping.test/en/15 edition.test/en/53.html
""".split()


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def matching_rule(host: str, path: str, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``length, rule, verdict``; null if none does."""
    fits = []
    for rule, verdict in rules:
        rule_host, slash, rest = rule.partition("/")
        fit = (F.concat(F.lit("."), host).endswith("." + rule_host)) & F.col(path).startswith(slash + rest)
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                         F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def url_ngrams(host: str, path: str) -> Column:
    """Overlapping character n-grams of host and path, with marked ends; the
    same text gives other n-grams in a host than in a path."""

    def ngrams(text: Column, mark: str) -> Column:
        text = F.concat(F.lit("^"), text, F.lit("$"))
        last = F.greatest(F.char_length(text) - (NGRAM_CHARS - 1), F.lit(1))
        return F.transform(F.sequence(F.lit(1), last),
                           lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(NGRAM_CHARS))))

    return F.concat(ngrams(F.col(host), "h"), ngrams(F.col(path), "p"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``host, path, label``: the built-in examples; label 1 is to block."""
    rows = [(url, 1.0) for url in BLOCKED_URLS] + [(url, 0.0) for url in ALLOWED_URLS]
    urls = spark.createDataFrame([("http://" + url, label) for url, label in rows], "url string, label double")
    host, path = host_and_path("url")
    return urls.select(host.alias("host"), path.alias("path"), "label")


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on ``host, path, label``."""
    stages = [HashingTF(inputCol="url_ngrams", outputCol="url_features", numFeatures=NGRAM_BUCKETS, binary=True),
              LogisticRegression(featuresCol="url_features", labelCol="label", predictionCol="url_blocked",
                                 probabilityCol="url_probability", rawPredictionCol="url_margin", regParam=0.01, threshold=BLOCK_FROM)]
    data = labelled.select(url_ngrams("host", "path").alias("url_ngrams"), "label").coalesce(1)
    return Pipeline(stages=stages).fit(data)


def judge_urls(pages: DataFrame, model: PipelineModel, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Add ``host, path, rule, verdict`` to pages with a ``url``; columns of
    these names are replaced.

    ``verdict`` is that of the longest rule that fits, else the classifier's.
    A URL that is null or has no ``://`` is judged as empty host and path.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path("url")
    urls = pages.select(*kept, host.alias("host"), path.alias("path"))
    scored = model.transform(urls.withColumn("url_ngrams", url_ngrams("host", "path")))
    rule = matching_rule("host", "path", rules)
    return (scored.withColumn("url_rule", rule)
            .select(*kept, "host", "path", F.col("url_rule.rule").alias("rule"), F.coalesce(
                "url_rule.verdict", F.when(F.col("url_blocked") == 1, "block").otherwise("allow")).alias("verdict")))
