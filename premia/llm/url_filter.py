"""URL filters: fixed rules first, a small classifier for the rest.

A rule names a host and the beginning of a path; it fits that host and all its
subdomains, and the longest fitting rule decides.  URLs without a rule are
judged by a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, path)
Rule = tuple[str, str, str]
RULES: tuple[Rule, ...] = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
                           ("allow", "org", "/fr/"))
GRAMS = (3, 4, 5)
SLOTS = 1 << 16


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None)
    for verdict, of, start in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(mark: str, text: Column, n: int) -> Column:
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    at = F.when(F.length(framed) >= n, F.sequence(F.lit(1), F.length(framed) - n + 1)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n))))


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of ^host$ and ^path$, marked by where they are from."""
    return F.concat(*[_grams(mark, text, n) for mark, text in (("h", host), ("p", path)) for n in GRAMS])


def _with_parts(urls: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    return urls.withColumns({"host": host_of(url), "path": path_of(url)})


HASHING = {"inputCol": "grams", "outputCol": "features", "numFeatures": SLOTS, "binary": True}


def url_classifier(labelled: DataFrame):
    """A classifier from (url, blocked boolean); rows without a label are left out, both labels weigh the same."""
    rows = _with_parts(labelled.where("blocked is not null")).select(
        grams(F.col("host"), F.col("path")).alias("grams"), F.col("blocked").cast("double").alias("label"))
    share = rows.agg(F.avg("label")).first()[0] or 0.5
    weighed = rows.withColumn("weight", F.when(F.col("label") == 1.0, 0.5 / share).otherwise(0.5 / max(1 - share, 1e-9)))
    return LogisticRegression(maxIter=25, regParam=0.001, weightCol="weight").fit(
        HashingTF(**HASHING).transform(weighed.coalesce(1)))


def url_verdicts(pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict (allow or block).

    rule is the deciding rule, such as ``net/``, or null where the classifier
    decides.  A null URL, or one without ://, has an empty host and path.  Equal
    URLs get equal verdicts.  Other columns are ignored.
    """
    model = url_classifier(labelled)
    rows = _with_parts(pages.select("page_id", "url")).withColumn(
        "found", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "grams", F.when(F.col("found").isNull(), grams(F.col("host"), F.col("path"))).otherwise(
            F.array().cast("array<string>")))
    judged = model.transform(HashingTF(**HASHING).transform(rows))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce(
        "found.verdict", F.when(F.col("prediction") == 1.0, "block").otherwise("allow")).alias("verdict"))
