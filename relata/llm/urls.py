"""URL verdicts by rules, then by logistic regression on hashed character n-grams."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.sources.scratch import scratch_path

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]

# A small labelled table, made up: names of unwanted and of ordinary sites.
BLOCKED = ["free-pills", "adult-cams", "spam-links", "xxx-adult", "pills-online", "win-casino", "link-farm", "cheap-meds", "casino-bonus", "spam-mail", "adult-chat", "free-spins", "best-bets", "cheap-loans"]
ALLOWED = ["gardening", "thenews", "city-library", "weather", "recipes", "university", "museum", "the-times", "football", "travelnotes", "health", "bookshop"]


def labelled_urls(spark: SparkSession) -> DataFrame:
    rows = [(f"https://{sub}{name}.example.org/{lang}/{n}", label) for label, names in ((1.0, BLOCKED), (0.0, ALLOWED))
            for n, name in enumerate(names) for sub in ("", "www.", "blog.", "m.") for lang in ("en", "de")]
    return spark.createDataFrame(rows, "url string, label double")


def url_parts(urls: DataFrame) -> DataFrame:
    """Adds host (lower case) and path; both empty for a null url or one without ``://``."""
    after = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(after, "^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": path})


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Adds host, path, rule and verdict. The longest fitting rule decides, else the model.

    Columns of these names in ``urls`` are replaced. A null url has an empty host and path and is
    judged like any other; repeated rows get equal verdicts.
    """
    def vectors(df: DataFrame) -> DataFrame:
        full = F.concat(F.lit("^"), "host", F.lit("$"), "path")
        grams = F.flatten(F.array(*(
            F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(full) - n + 1)), lambda i, n=n: F.substring(full, i, n))
            for n in (3, 4)
        )))
        return HashingTF(numFeatures=1 << 14, binary=True, inputCol="_grams", outputCol="_vector").transform(df.withColumn("_grams", grams))

    model = LogisticRegression(featuresCol="_vector", regParam=0.01, maxIter=50, predictionCol="_blocked", probabilityCol="_p", rawPredictionCol="_raw")
    # A fitted model keeps its training summary, which holds the session and cannot be sent to
    # executors; the saved model does not.
    path = scratch_path(urls.sparkSession, "url-model")
    model.fit(vectors(url_parts(labelled))).save(path)
    found = LogisticRegressionModel.load(path).transform(vectors(url_parts(urls)))
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("_blocked") > 0, "block").otherwise("allow")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        host, _, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return found.withColumns({"rule": rule, "verdict": verdict}).drop("_grams", "_vector", "_blocked", "_p", "_raw")


def url_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, labelled_urls(spark), RULES).drop("url")
