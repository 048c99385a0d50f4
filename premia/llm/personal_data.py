"""Personal data in texts, by fixed patterns and weak supervision.

Four fixed patterns find e-mail addresses, IP addresses, card numbers and phone
numbers; what they find and their checks confirm always counts.  Looser patterns
propose more spans: access keys, phone numbers without a country code, and
e-mail addresses written out in words.  Labelers vote on every span: one looks at
its form, one looks its parts up in short lists, one looks for cue words before
it, one at what stands on either side.  Expectation-maximisation over the counts
of vote patterns estimates how reliable each labeler is, and a logistic
regression fitted to the resulting probabilities decides about proposed spans.

Only vote patterns and their counts, at most a few hundred rows, leave the
executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm.tables import documents, written

#: Possessive quantifiers keep long runs of one character class linear; they match what greedy ones would.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

KEY = r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,128}+(?![A-Za-z0-9])"
LOCAL_PHONE = r"(?<![0-9+)-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9-])"
SPELT_EMAIL = (r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+\x20?[\[(]at[\])]\x20?[a-z0-9-]{1,63}"
               r"(?:\x20?(?:[\[(]dot[\])]|\.)\x20?[a-z0-9-]{1,63}){1,4}")

#: Words that often stand before personal data, and endings and beginnings that such data often have.
CUES = r"(?i)\b(?:e-?mail|mail|contact|phone|tel|call|mobile|fax|card|visa|iban|token|key|secret|password|ip|host)\b"
KNOWN = {"email": r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$", "ip": r"^(?!0|10\.|127\.|192\.168\.|169\.254\.)",
         "card": r"^(?:4|5[1-5]|3[47]|6011|65|2[2-7])", "phone": r"^(?:\+[1-9]|\(?[2-9])", "key": r"[0-9].*[A-Fa-f]|[A-Fa-f].*[0-9]"}
LABELERS = 4
KINDS = ("email", "ip", "card", "phone", "key")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, value, before, after) for all leftmost, non-overlapping matches; positions in code points.

    The text between matches and the matches themselves alternate, so adding up
    their lengths gives the positions.
    """
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")

    def placed(values: Column, between: Column) -> Column:
        def step(so_far: Column, i: Column) -> Column:
            start = so_far["at"] + F.length(F.get(between, i))
            end = start + F.length(F.get(values, i))
            found = F.struct(start.alias("start"), end.alias("end"), F.get(values, i).alias("value"),
                             F.right(F.get(between, i), F.lit(24)).alias("before"),
                             F.left(F.get(between, i + 1), F.lit(1)).alias("after"))
            return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(found)).alias("found"))

        return F.aggregate(F.sequence(F.lit(0), F.size(values) - 1), F.struct(F.lit(0).alias("at"), empty.alias("found")),
                           step, lambda all_: all_["found"])

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: F.when(
        F.size(values) > 0, let(F.split(text, pattern, -1), lambda between: placed(values, between))).otherwise(empty))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, F.length(number) - i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def _confirmed(kind: str) -> Callable[[Column], Column]:
    if kind == "ip":
        return lambda m: m["value"].rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return lambda m: F.when(F.length(digits(m["value"])).between(13, 19), passes_luhn(digits(m["value"]))).otherwise(False)
    if kind == "phone":
        return lambda m: F.length(digits(m["value"])).between(9, 15)
    return lambda m: F.lit(True)


def _voted(kind: str, base: bool) -> Callable[[Column], Column]:
    """The span with one digit per labeler: 1 for, 0 against."""

    def vote(m: Column) -> Column:
        form = F.lit(True) if base else F.length(m["value"]).isin(32, 40, 64, 128) if kind == "key" else F.length(
            m["value"]) >= 10
        votes = [form, m["value"].rlike(KNOWN[kind]), m["before"].rlike(CUES),
                 m["before"].rlike(r"""(?:^|[\s"'(:=,;|])$""") & m["after"].rlike(r"""^(?:$|[\s"'),;:.|!?])""")]
        text = F.concat(*[F.when(v, "1").otherwise("0") for v in votes])
        return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                        F.lit(base).alias("base"), F.concat(F.lit(f"{kind}:"), text).alias("votes"))

    return vote


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): confirmed spans, and proposed ones that overlap none of them, each with its votes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", text.alias("text")).withColumns({
        "email": F.when(F.col("text").contains("@"), matches(F.col("text"), EMAIL)),
        "ip": matches(F.col("text"), IP), "card": matches(F.col("text"), CARD),
        "phone": F.when(F.col("text").contains("+"), matches(F.col("text"), PHONE)),
        "more_key": matches(F.col("text"), KEY), "more_phone": matches(F.col("text"), LOCAL_PHONE),
        "more_email": F.when(F.lower("text").rlike(r"[\[(]at[\])]"), matches(F.col("text"), SPELT_EMAIL))})
    none = F.array().cast("array<struct<kind:string,start:int,end:int,base:boolean,votes:string>>")
    sure = F.concat(*[F.coalesce(F.transform(F.filter(k, _confirmed(k)), _voted(k, True)), none)
                      for k in ("email", "ip", "card", "phone")])
    more = F.concat(*[F.coalesce(F.transform(f"more_{k}", _voted(k, False)), none) for k in ("email", "phone", "key")])
    apart = lambda known: F.concat(known, F.filter(more, lambda m: ~F.exists(
        known, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))))
    return found.select("doc_id", let(sure, apart).alias("spans"))


def reliabilities(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """By vote pattern (``kind:0101``), how probably its spans are personal data, by expectation-maximisation.

    Each labeler has one rate of votes for among true spans and one among false
    ones; each kind has its own share of true spans.  It starts from majorities.
    """
    votes = {p: [int(v) for v in p.split(":")[1]] for p in counts}
    truth = {p: (sum(v) + 0.5) / (LABELERS + 1) for p, v in votes.items()}
    for _ in range(rounds):
        rate = {}
        for side in (True, False):
            weight = {p: n * (truth[p] if side else 1 - truth[p]) for p, n in counts.items()}
            total = sum(weight.values())
            rate[side] = [(sum(w * votes[p][i] for p, w in weight.items()) + 1) / (total + 2) for i in range(LABELERS)]
        share = {}
        for kind in {p.split(":")[0] for p in counts}:
            own = [p for p in counts if p.startswith(f"{kind}:")]
            share[kind] = (sum(counts[p] * truth[p] for p in own) + 1) / (sum(counts[p] for p in own) + 2)
        for p, vote in votes.items():
            odds = share[p.split(":")[0]], 1 - share[p.split(":")[0]]
            for i, v in enumerate(vote):
                odds = tuple(o * (rate[s][i] if v else 1 - rate[s][i]) for o, s in zip(odds, (True, False)))
            truth[p] = odds[0] / sum(odds)
    return truth


def accepted_patterns(spark: SparkSession, counts: dict[str, int]) -> list[str]:
    """The vote patterns whose spans the final classifier takes for personal data."""
    if not counts:
        return []
    truth = reliabilities(counts)
    features = {p: Vectors.dense([float(v) for v in p.split(":")[1]] + [float(p.startswith(f"{k}:")) for k in KINDS])
                for p in counts}
    rows = [(p, features[p], float(label), n * (truth[p] if label else 1 - truth[p]) + 1e-6)
            for p, n in counts.items() for label in (0, 1)]
    table = spark.createDataFrame(rows, ["votes", "features", "label", "weight"]).coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30).fit(table)
    return [r["votes"] for r in model.transform(table.where("label = 1")).where("prediction = 1").collect()]


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    The counts and base_sha256 cover the spans of the fixed patterns: the
    lowercase hex SHA-256 of ``kind:start:end`` joined by commas, by kind in the
    order of the counts and then by start, in code points with end exclusive.
    spans lists these and the accepted proposals in the same way, keys last.  A
    null text is empty.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = written(candidates(docs), "personal-data")
    counts = {r[0]: r[1] for r in rows.select(F.explode("spans.votes").alias("votes")).groupBy("votes").count().collect()}
    accepted = F.array(*[F.lit(p) for p in accepted_patterns(spark, counts)]).cast("array<string>")
    kept = F.filter("spans", lambda s: s["base"] | F.array_contains(accepted, s["votes"]))
    place = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.sort_array(F.transform(kept, lambda s: F.struct(
        F.array_position(place, s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind"), s["base"].alias("base"))))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("ordered", lambda s: s["base"])
    return rows.select("doc_id", ordered.alias("ordered")).select(
        "doc_id", *[F.size(F.filter(base, lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS[:4]],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("ordered")).alias("spans"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data(documents(spark, folder))
