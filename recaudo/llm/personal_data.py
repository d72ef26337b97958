"""Finding and redacting personal data in texts.

Validated patterns give a base of spans that always stay. They miss data whose match
ran into its surroundings, as two card numbers side by side do. Broader generators
therefore propose further spans, which may overlap. Boosted trees learn from all
documents which formats and contexts go with validated data. A threshold per kind, set
on scores by trees that didn't see the text, selects the proposals to add. Phone numbers without a country's
'+' are never validated, so words such as "call" before a number count as evidence
too. All of it runs as SQL expressions.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby
from math import prod
from operator import itemgetter

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.llm.batches import whole_text

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and a look at the character before keep long runs of letters or
# digits linear; they match what the plain patterns match. An address may also start
# right after another match, where \G holds.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: A number up to 255.
PART = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

PROPOSED = {
    "email": r"(?<![^\s@,;<>()])[^\s@,;<>()]{1,64}@[^\s@,;<>()]{1,255}\.\p{L}{2,24}",
    "ip": rf"(?<![0-9]){PART}(?:\.{PART}){{3}}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?:\+?[0-9]{1,3}[ .-]?\(?|\()[0-9]{2,4}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
}

#: Words that announce a phone number, with up to two more words before it.
ANNOUNCED = (r"(?i)(?<!\p{L})(?:t[ée]l|t[ée]l[ée]phone[rz]?|tel[ée]fono|fono|telefon|phone|call|dial|ring"
             r"|mobile?|m[óo]vil|cell|celular|fax|sms|whatsapp|handy|anruf(?:en)?|rufnummer|ll[áa]m(?:e|ar|a|anos|enos)"
             r"|appele[rz]|portable)(?:[^\p{L}0-9]+\p{L}+){0,2}[^\p{L}0-9]*$")
#: Characters before a span in which such words are looked for.
LEAD = 40
#: What the trees see of a proposed span, and how many values each has.
FEATURES = {"kind": 4, "digits": 4, "checksum": 2, "parted": 2, "bracket": 2, "foreign": 2, "before": 3, "after": 3,
            "announced": 2}
#: Least share of phone numbers taken to be announced, so that a few chance words before
#: other numbers don't stand for many phone numbers.
LEAST_ANNOUNCED = 0.5
#: Share of the proposals above a threshold that must overlap validated data of their
#: kind or, for phone numbers, be taken for one by the words before them.
PRECISION = 0.9
TREES = 10
DEPTH = 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether up to 20 digits pass the checksum of card numbers."""
    padded = F.lpad(digits, 20, "0")
    total = F.lit(0)
    for place in range(20):
        digit = F.substring(padded, place + 1, 1).cast("int")
        total += digit if place % 2 else 2 * digit - F.when(digit > 4, 9).otherwise(0)
    return total % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"),
    "card": lambda value: F.length(_digits(value)).between(13, 19) & _luhn(F.right(_digits(value), F.lit(20))),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _matches(text: Column, pattern: str) -> Column:
    """All matches from left to right: start and end in code points, the match, and
    the text before and the character after it."""
    pieces, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pair = F.struct(pieces.alias("pieces"), found.alias("found"))

    def spans(both: Column) -> Column:
        pieces, found = both["pieces"], both["found"]
        places = F.sequence(F.lit(0), F.size(found) - 1)
        ends = F.aggregate(places, F.array(F.lit(0)), lambda ends, i: F.concat(ends, F.array(
            F.element_at(ends, -1) + F.length(pieces[i]) + F.length(found[i]))))
        return F.transform(F.arrays_zip(found.alias("value"), F.slice(ends, 2, F.size(found)).alias("end"),
                                        F.slice(pieces, 1, F.size(found)).alias("left"),
                                        F.slice(pieces, 2, F.size(found)).alias("next")),
                           lambda m: F.struct((m["end"] - F.length(m["value"])).alias("start"), m["end"].alias("end"),
                                              m["value"].alias("value"), F.right(m["left"], F.lit(LEAD)).alias("lead"),
                                              F.left(m["next"], F.lit(1)).alias("after")))

    # A one-element array names the pair, so that the text is matched once.
    found_any = F.element_at(F.transform(F.array(pair), lambda both: F.when(
        F.size(both["found"]) > 0, spans(both))), 1)
    return F.when(text.rlike("[0-9@]"), found_any)


def _base_spans(text: Column, kind: str) -> Column:
    valid = F.filter(_matches(text, BASE[kind]), lambda m: VALID[kind](m["value"]))
    plain = F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                                                  m["end"].alias("end")))
    return F.coalesce(plain, F.array().cast("array<struct<kind:string,start:int,end:int>>"))


def _edge(character: Column) -> Column:
    """What stands beside a span: white space or nothing, a sign, or a letter or digit."""
    return F.when(character.rlike(r"^\s*$"), 0).when(character.rlike(r"[\p{L}\p{N}]"), 2).otherwise(1)


def _code(kind: str, match: Column) -> Column:
    """The features of a proposed span as one number, below the product of ``FEATURES``."""
    value, digits = match["value"], _digits(match["value"])
    count = F.length(digits)
    features = {
        "kind": F.lit(KINDS.index(kind)),
        "digits": F.when(count < 9, 0).when(count < 11, 1).when(count < 13, 2).otherwise(3),
        "checksum": _luhn(F.right(digits, F.lit(20))).cast("int"),
        "parted": value.rlike("[0-9)][ .-]").cast("int"),
        "bracket": F.contains(value, F.lit("(")).cast("int"),
        "foreign": value.rlike(r"[^\x00-\x7F]").cast("int"),
        "before": _edge(F.right(match["lead"], F.lit(1))), "after": _edge(match["after"]),
        "announced": match["lead"].rlike(ANNOUNCED).cast("int") if kind == "phone" else F.lit(0)}
    code = F.lit(0)
    for name, values in FEATURES.items():
        code = code * values + features[name]
    return code


def _proposals(text: Column, base: Column) -> Column:
    """Proposed spans with their feature code and whether validated data of their kind overlaps them."""
    def described(kind: str) -> Column:
        spans = F.transform(_matches(text, PROPOSED[kind]), lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
            _code(kind, m).alias("code"),
            F.exists(base, lambda b: (b["kind"] == kind) & (b["start"] < m["end"])
                     & (b["end"] > m["start"])).alias("known")))
        return F.coalesce(spans, F.array().cast(
            "array<struct<kind:string,start:int,end:int,code:int,known:boolean>>"))

    return F.concat(*map(described, PROPOSED))


def _with_candidates(docs: DataFrame) -> DataFrame:
    based = docs.withColumn("_base", F.concat(*[_base_spans(whole_text(), kind) for kind in KINDS]))
    return based.withColumn("_proposed", _proposals(whole_text(), F.col("_base")))


def _labelled(counts: list) -> list[tuple[int, float, float]]:
    """Code, label and weight of the proposals: 1 for validated data and announced phone numbers.

    Phone numbers that are neither can't be told from other numbers one by one, but
    their share of a format follows from how many of it are announced, as the validated
    numbers show which share of phone numbers is. The rest of a format is split so.
    """
    kinds = prod(FEATURES.values()) // FEATURES["kind"]
    phones = [row for row in counts if row.code // kinds == KINDS.index("phone")]
    known = sum(row.weight for row in phones if row.known)
    share = sum(row.weight for row in phones if row.known and row.code % 2) / known if known else 1.0
    unseen = 1 / max(share, LEAST_ANNOUNCED) - 1
    announced = {row.code // 2: row.weight for row in phones if row.code % 2 and not row.known}
    rows = []
    for row in counts:
        right = row.weight if row.known or row in phones and row.code % 2 else 0.0
        if row in phones and not right:
            right = min(row.weight, announced.get(row.code // 2, 0.0) * unseen)
        rows += [(row.code, label, weight) for label, weight in ((1.0, right), (0.0, row.weight - right)) if weight > 0]
    return rows


def learn_formats(docs: DataFrame) -> list[int]:
    """Feature codes of the proposals to accept, learned from all of ``docs``.

    Each half of the texts trains trees that score the other half, which thresholds are
    set on; a code's own score is the mean of both. The trees train on one weighted row per
    code and outcome, so their input is bounded by the number of codes, not by the
    documents. Where all proposals have the same label there is nothing to learn, and all
    or none are accepted. Where one half's do, both trees learn from all texts.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half")
    proposals = _with_candidates(docs.select("text")).select(half, F.explode("_proposed").alias("p")).select("half", "p.*")
    counts = proposals.groupBy("code", "known", "half").agg(F.count("*").cast("double").alias("weight")).collect()
    labelled = [(*row, part) for part in (0, 1) for row in _labelled([row for row in counts if row.half == part])]
    if len({label for _, label, _, _ in labelled}) < 2:
        return sorted({code for code, label, _, _ in labelled if label})
    size = prod(FEATURES.values())
    columns = []
    for name, values in FEATURES.items():
        size //= values
        columns.append((F.floor(F.col("code") / size) % values).cast("double").alias(name))
    rows = docs.sparkSession.createDataFrame(labelled, "code int, label double, weight double, half int")
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        rows.select("*", *columns)).coalesce(1)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, weightCol="weight", seed=1, minInstancesPerNode=1)
    apart = len({(label, part) for _, label, _, part in labelled}) == 4
    scores = []
    for part in (0, 1) if apart else (0,):
        model = trees.fit(table.where(F.col("half") != part) if apart else table)
        scored = model.transform(table).select(vector_to_array("probability")[1].alias("score"), *rows.columns).collect()
        scores.append({row.code: row.score for row in scored})
    kinds = prod(FEATURES.values()) // FEATURES["kind"]
    by_kind = defaultdict(list)
    for code, label, weight, part in labelled:
        by_kind[code // kinds].append((scores[part if apart else 0][code], label, weight))
    least = {kind: _threshold(some) for kind, some in by_kind.items()}
    return sorted(code for code in scores[0] if sum(s[code] for s in scores) / len(scores) >= least[code // kinds])


def _threshold(scored: list[tuple[float, float, float]]) -> float:
    """The lowest score at which enough proposals from there up are labelled as personal
    data, given the score, label and weight of each."""
    best, right, total = float("inf"), 0.0, 0.0
    for score, same in groupby(sorted(scored, reverse=True), key=itemgetter(0)):
        for _, label, weight in same:
            right, total = right + weight * label, total + weight
        if right >= PRECISION * total:
            best = score
    return best


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``base_spans`` and ``spans`` to each row of ``docs``: arrays of kind, start and
    end (in code points, the end exclusive) in the order of ``KINDS``, then of start.

    ``spans`` holds the validated base and what the trees add: accepted proposals that
    no base span of their kind overlaps. A null or empty text has no spans. Existing
    columns of these names are replaced; others stay.
    """
    accepted = F.array(*map(F.lit, learn_formats(docs))).cast("array<int>")
    added = F.filter("_proposed", lambda p: ~p["known"] & F.array_contains(accepted, p["code"]))

    def of(kind: str) -> Column:
        plain = F.transform(_of_kind(added, kind),
                            lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
        return F.array_sort(F.concat(_of_kind("_base", kind), plain))

    return (_with_candidates(docs).withColumn("spans", F.concat(*map(of, KINDS)))
            .withColumn("base_spans", F.col("_base")).drop("_base", "_proposed"))


def redact(docs: DataFrame) -> DataFrame:
    """Replace each personal span in ``text`` by its kind in brackets, as ``[email]``.

    Of overlapping spans the first is named and the rest of the others removed with
    it. Columns and rows of ``docs`` stay as they are otherwise; a null text stays null.
    """
    found = find_personal_data(docs.select("text", F.struct(*docs.columns).alias("row")))
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(done: Column, span: Column) -> Column:
        start, end, kind = span["start"], span["end"], span["kind"]
        kept = F.concat(done["text"], F.substr("text", done["at"] + 1, start - done["at"]), F.lit("["), kind, F.lit("]"))
        return F.struct(F.greatest(done["at"], end).alias("at"),
                        F.when(start >= done["at"], kept).otherwise(done["text"]).alias("text"))

    clean = F.aggregate(ordered, begin, cut, lambda done: F.concat(
        done["text"], F.substr("text", done["at"] + 1, F.length("text"))))
    redacted = F.when(F.size("spans") > 0, clean).otherwise(F.col("text")).alias("text")
    return found.select(*[redacted if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])


def _of_kind(spans: Column | str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places found."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    counts = [F.size(_of_kind("base_spans", kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(docs).select(
        "doc_id", *counts, F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))
