"""Personal data: fixed patterns, and further spans by weak supervision.

Emails, IP addresses, card and phone numbers are found by pattern and always
reported.  Other candidates, such as access tokens and account numbers, are
judged.  Labelers vote on each one: its own shape, a gazetteer of field names
beside it, the punctuation round it.  Expectation-maximisation over the counts
of vote combinations estimates how reliable each labeler is; its posteriors
then train a logistic classifier of votes and features, which decides.
Vote combinations are few whatever the corpus' size, so only their counts
reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.tables import documents, written

# Searches start only where a run of the first part's characters starts, or
# where the last match ended, so long runs are read once.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

# Candidates beyond the fixed patterns.
SECRET = r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{16,}+"
ACCOUNT = r"(?<![A-Za-z0-9])(?:[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![A-Za-z0-9])"

PART = 64

# Names of fields that hold personal data or credentials.
FIELD_NAMES = ["account", "api key", "api_key", "apikey", "auth", "bearer", "credential", "iban",
               "insurance", "key", "passport", "passwd", "password", "secret", "social security",
               "ssn", "tax id", "token"]


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(found: Column) -> Column:
    digits = F.reverse(_digits(found))
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.when(
        i % 2 == 1, F.substring(digits, i, F.lit(1)).cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                     F.substring(digits, i, F.lit(1)).cast("int") + 1)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


BASE: list[tuple[str, str, Callable[[Column], Column]]] = [
    ("email", EMAIL, lambda found: F.lit(True)),
    ("ip", IP, lambda found: found.rlike(BYTE_PARTS)),
    ("card", CARD, lambda found: F.when(F.length(_digits(found)).between(12, 19),
                                        _passes_luhn(found)).otherwise(False)),
    ("phone", PHONE, lambda found: F.length(_digits(found)).between(9, 15)),
]

EXTRA: list[tuple[str, str]] = [("secret", SECRET), ("account", ACCOUNT)]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` with its place (in code points, end
    exclusive), the 40 characters before it and the 8 after it.

    A fold that grows a list copies it at every step.  So places are first
    counted within parts of ``PART`` matches, which then move as a whole."""
    gaps = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,found:string,before:string,after:string>>")
    pairs = F.filter(F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                                  gaps.alias("gap"), F.slice(gaps, 2, F.size(gaps)).alias("next")),
                     lambda p: p["found"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["found"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), pair["found"].alias("found"),
            F.right(pair["gap"], F.lit(40)).alias("before"),
            F.left(pair["next"], F.lit(8)).alias("after")))).alias("spans"))

    def parts(pairs: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(PART)), lambda first: F.aggregate(
            F.slice(pairs, first, F.lit(PART)), start, step))

    def shifts(parts: Column) -> Column:
        return F.aggregate(parts, F.array(F.lit(0)), lambda ends, part: F.concat(
            ends, F.array(F.element_at(ends, -1) + part["at"])))

    def joined(parts: Column) -> Column:
        return _once(shifts(parts), lambda ends: F.flatten(F.transform(
            parts, lambda part, i: F.transform(part["spans"], lambda span: F.struct(
                (span["start"] + ends[i]).alias("start"), (span["end"] + ends[i]).alias("end"),
                *[span[c].alias(c) for c in ("found", "before", "after")])))))

    placed = _once(pairs, lambda pairs: _once(parts(pairs), joined))
    return F.when(text.rlike(pattern), placed).otherwise(empty)


def votes(span: Column) -> dict[str, Column]:
    """Each labeler's vote on a candidate: 1 for, -1 against, 0 none."""
    found, before = span["found"], F.lower(span["before"])
    mixed = found.rlike("[0-9]") & found.rlike("[A-Za-z]")
    named = before.rlike(r"\b(?:" + "|".join(FIELD_NAMES) + r")\b")
    assigned = before.rlike(r"[:=]\s*[\"']?$")
    return {
        "shape": F.when(mixed & (F.length(F.regexp_replace(found, "[^0-9]", "")) >= 4), 1)
        .when(~found.rlike("[0-9]"), -1).otherwise(0),
        "gazetteer": F.when(named, 1).otherwise(-1),
        "context": F.when(assigned, 1).when(before.rlike(r"[a-z,.]\s$"), -1).otherwise(0),
        "closing": F.when(span["after"].rlike("^[\"';]"), 1).otherwise(0),
    }


LABELERS = ["shape", "gazetteer", "context", "closing"]


def features(found: Column) -> list[Column]:
    """What the classifier sees of a candidate itself, each 1 or 0: length,
    both cases of letters, and many different characters for its length."""
    different = F.size(F.array_distinct(F.split(found, "")))
    return [(F.length(found) >= 32).cast("int"), found.rlike("[a-z].*[A-Z]|[A-Z].*[a-z]").cast("int"),
            (different * 2 >= F.length(found)).cast("int")]


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def estimate_posteriors(counts: dict[tuple[int, ...], int], rounds: int = 50
                        ) -> dict[tuple[int, ...], float]:
    """Expectation-maximisation: the chance that a candidate with each vote
    combination is personal data.  Labelers err independently; each starts out
    right four times in five."""
    if not counts:
        return {}
    total, labelers = sum(counts.values()), range(len(next(iter(counts))))
    prior = 0.5
    given = [{(vote, truth): {1: (0.2, 0.8), -1: (0.8, 0.2), 0: (0.5, 0.5)}[vote][truth]
              for vote in (-1, 0, 1) for truth in (0, 1)} for _ in labelers]
    posteriors: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for combination in counts:
            odds = math.log(prior / (1 - prior)) + sum(
                math.log(given[i][vote, 1] / given[i][vote, 0])
                for i, vote in enumerate(combination))
            posteriors[combination] = _sigmoid(odds)
        weight = [sum(n * (1 - posteriors[c]) for c, n in counts.items()),
                  sum(n * posteriors[c] for c, n in counts.items())]
        prior = min(0.95, max(0.05, weight[1] / total))
        for i in labelers:
            for vote in (-1, 0, 1):
                for truth in (0, 1):
                    seen = sum(n * (posteriors[c] if truth else 1 - posteriors[c])
                               for c, n in counts.items() if c[i] == vote)
                    start = {1: (0.2, 0.8), -1: (0.8, 0.2), 0: (0.5, 0.5)}[vote][truth]
                    given[i][vote, truth] = (seen + 10 * start) / (weight[truth] + 15)
    return posteriors


def fit_classifier(counts: dict[tuple[int, ...], int], posteriors: dict[tuple[int, ...], float],
                   steps: int = 500, rate: float = 0.5) -> list[float]:
    """Logistic regression of the votes' posteriors on votes and features: bias,
    then weights.  ``posteriors`` goes by the votes, which come first."""
    weights = [0.0] * (1 + (len(next(iter(counts))) if counts else 0))
    total = sum(counts.values()) or 1
    for _ in range(steps):
        slope = [0.0] * len(weights)
        for combination, n in counts.items():
            inputs = (1, *combination)
            error = posteriors[combination[:len(LABELERS)]] - _sigmoid(
                sum(w * x for w, x in zip(weights, inputs)))
            for i, x in enumerate(inputs):
                slope[i] += n * error * x
        weights = [w + rate * s / total for w, s in zip(weights, slope)]
    return weights


def _span(match: Column, rank: int, kind: str) -> Column:
    """Spans sort by their start, then by their kind's rank."""
    return F.struct(match["start"].alias("start"), F.lit(rank).alias("rank"),
                    match["end"].alias("end"), F.lit(kind).alias("kind"))


def _base_spans(rank: int, kind: str, found: Column, valid: Callable[[Column], Column]) -> Column:
    return F.transform(F.filter(found, lambda match: valid(match["found"])),
                       lambda match: _span(match, rank, kind))


def _candidates(rank: int, kind: str, found: Column) -> Column:
    return F.transform(found, lambda match: F.struct(
        _span(match, rank, kind).alias("span"),
        F.array(*[votes(match)[name] for name in LABELERS], *features(match["found"]))
        .alias("inputs")))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, base, extra)`` per row of ``docs``: arrays of spans with
    ``start``, ``end`` (code points, end exclusive) and ``kind``, in order.

    ``base`` holds the fixed patterns' matches, ``extra`` the candidates that
    the classifier accepts and no base span overlaps.  A null text counts as
    empty.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    base = F.array_sort(F.concat(*[
        _base_spans(rank, kind, matches(F.col("text"), pattern), valid)
        for rank, (kind, pattern, valid) in enumerate(BASE)]))
    judged = F.concat(*[_candidates(rank, kind, matches(F.col("text"), pattern))
                        for rank, (kind, pattern) in enumerate(EXTRA, len(BASE))])
    spans = written(rows.select("id", base.alias("base"), judged.alias("candidates")), "spans")

    counts = {tuple(row["inputs"]): row["count"] for row in (
        spans.select(F.explode("candidates.inputs").alias("inputs")).groupBy("inputs").count()
        .collect())}
    by_votes: dict[tuple[int, ...], int] = {}
    for inputs, n in counts.items():
        voted = inputs[:len(LABELERS)]
        by_votes[voted] = by_votes.get(voted, 0) + n
    weights = fit_classifier(counts, estimate_posteriors(by_votes))

    def accepted(candidate: Column) -> Column:
        score = F.lit(weights[0])
        for i, weight in enumerate(weights[1:]):
            score = score + candidate["inputs"][i] * weight
        span = candidate["span"]
        return (score > 0) & ~F.exists("base", lambda b: (b["start"] < span["end"])
                                       & (span["start"] < b["end"]))

    extra = F.transform(F.filter("candidates", accepted), lambda c: c["span"])
    return spans.select(F.col("id").alias(id_col), "base", F.array_sort(extra).alias("extra"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the fixed patterns'
    spans, and all spans."""
    found = personal_data(documents(spark, base_dir))
    counts = [F.size(F.array_remove(F.transform("base", lambda s: s["kind"] == kind), False))
              .cast("long").alias(f"n_{kind}") for kind, _, _ in BASE]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("base", "extra"))).alias("spans"))
