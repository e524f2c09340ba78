"""Personal data in texts, by strict formats and a span classifier trained without hand-made labels.

E-mail addresses, IP addresses, payment cards and international phone numbers in their strict format are always
reported. Looser strings, such as phone numbers without a country code or addresses written with ``(at)``, are
candidates. Three labelers vote on every span: its format, a gazetteer of prefixes and endings, and the words before
it. Expectation-maximisation over the counts of vote patterns estimates how reliable each labeler is, which gives
every pattern a probability; a logistic classifier over the spans' features learns from those and decides on the
candidates.

Spans are found, counted and masked by built-in functions only. What reaches the driver is one row for each
combination of a few features with few values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = "[A-Za-z0-9._%+-]"
#: The strict formats, each starting where no earlier start could match and without steps back.
FORMATS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A cheap test that a text can hold the format at all.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
LOOSE = {
    "phone": r"(?<![0-9A-Za-z.+(-])\(?[0-9][0-9 ().-]{5,}[0-9](?![0-9A-Za-z])",
    "email": r"(?i)(?<![A-Za-z0-9])[a-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[a-z0-9-]{1,64}(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]{1,64}){1,8}",
}
SPAN = "array<struct<start:int,end:int,kind:string,strict:boolean,value:string>>"
REACH = 40
#: Characters of the parts that long texts are cut into, so that a place in them is reached without reading all before it.
PART = 1024
#: Words before a span that speak for and against personal data, in English, French, German and Spanish.
FOR = r"phone|tel|call|fax|mobile|cell|contact|reach|mail|card|visa|téléphone|appel|courriel|carte|telefon|anruf|handy|karte|teléfono|llam|correo|tarjeta|móvil"
AGAINST = r"version|isbn|issn|doi|order|invoice|price|page|part|model|serial|date|year|chapter|licen[cs]e|figure|table|room|section|seite|preis|prix|precio|página"
#: Mail domains' usual endings, and card and calling prefixes in use.
ENDINGS = r"(?i)(com|org|net|edu|gov|info|de|fr|es|uk|eu|io)$"
PREFIXES = r"^(?:\+(?:1|2[07]|3[0-4]|36|39|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])|4|5[1-5]|3[47]|6011|\(?[2-9][0-9]{2}\)?[ .-])"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it occurs there."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """All values up to each one joined to a single number, block by block, as an array grows only by being copied."""

    def plain(block: Column) -> Column:
        return F.aggregate(block, F.array().cast("array<int>"),
                           lambda done, x: F.concat(done, F.array(F.coalesce(join(F.get(done, F.size(done) - 1), x), x))))

    def blocks(all_values: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(all_values))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.size(all_values) - 1, size), lambda at: plain(F.slice(all_values, at + 1, size)))

    def shifted(done: Column) -> Column:
        return let(plain(F.transform(done, lambda block: F.element_at(block, -1))), lambda ends: F.flatten(F.transform(
            done, lambda block, i: F.when(i == 0, block).otherwise(F.transform(block, lambda x: join(F.get(ends, i - 1), x))))))

    return let(values, lambda v: F.when(F.size(v) < 8, plain(v)).otherwise(let(blocks(v), shifted)))


def parts(text: Column) -> Column:
    """The text in parts of ``PART`` code points."""
    return F.when(F.length(text) <= PART, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0)))


def between(pieces: Column, start: Column, end: Column) -> Column:
    """The text from one place to another, out of its ``parts``."""
    first, last = (F.floor(at / PART).cast("int") for at in (start, end))
    near = (F.when(first == last, F.get(pieces, first)).when(first + 1 == last, F.concat_ws("", F.get(pieces, first), F.get(pieces, last)))
            .otherwise(F.array_join(F.slice(pieces, first + 1, F.greatest(last - first + 1, F.lit(0))), "")))
    return F.coalesce(F.substring(near, start - first * PART + 1, F.greatest(end - start, F.lit(0))), F.lit(""))


def matches(text: Column, pattern: str, kind: str, strict: bool) -> Column:
    """All matches from left to right with their places in code points."""

    def placed(found: Column) -> Column:
        lengths = F.zip_with(found["gaps"], found["hits"], lambda gap, hit: F.char_length(gap) + F.char_length(hit))
        return F.zip_with(running(F.slice(lengths, 1, F.size(found["hits"])), lambda a, b: a + b), found["hits"], lambda end, hit: F.struct(
            (end - F.char_length(hit)).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), hit.alias("value")))

    found = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"))
    return F.when(text.rlike(pattern), let(found, placed).cast(SPAN)).otherwise(F.array().cast(SPAN))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_valid(span: Column) -> Column:
    """What a format's matches have to meet besides their pattern."""
    value, count = span["value"], F.length(digits(span["value"]))
    return (F.when(span["kind"] == "ip", value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"))
            .when(span["kind"] == "card", F.call_function("luhn_check", digits(value)))
            .when(span["kind"] == "phone", count.between(9, 15)).otherwise(True))


def strict_spans(text: Column) -> Column:
    """Spans in the strict formats, by kind and then start."""
    found = []
    for kind in KINDS:
        spans = matches(text, FORMATS[kind], kind, True)
        if HINTS[kind]:
            spans = F.when(text.contains(HINTS[kind]), spans).otherwise(F.array().cast(SPAN))
        found.append(spans)
    return F.filter(F.concat(*found), is_valid)


def loose_spans(text: Column, strict: Column) -> Column:
    """Candidates outside all strict spans."""
    mails = F.when(text.rlike(r"(?i)[\[(]at[\])]"), matches(text, LOOSE["email"], "email", False)).otherwise(F.array().cast(SPAN))
    found = F.concat(matches(text, LOOSE["phone"], "phone", False), mails)

    def apart(spans: Column) -> Column:
        ends = running(F.transform(spans, lambda s: F.when(s["strict"], s["end"]).otherwise(0)), F.greatest)
        starts = running(F.reverse(F.transform(spans, lambda s: F.when(s["strict"], s["start"]).otherwise(2**31 - 1))), F.least)
        return let(F.struct(ends.alias("before"), F.reverse(starts).alias("after")), lambda near: F.filter(
            spans, lambda s, i: ~s["strict"] & (F.get(near["before"], i) <= s["start"]) & (F.get(near["after"], i) >= s["end"])))

    return let(found, lambda loose: F.when((F.size(loose) == 0) | (F.size(strict) == 0), loose)
               .otherwise(let(F.array_sort(F.concat(strict, loose)), apart)))


def vote(yes: Column, no: Column) -> Column:
    return F.when(no, -1).when(yes, 1).otherwise(0)


def features(pieces: Column, span: Column) -> dict[str, Column]:
    """The three votes (1 for, -1 against, 0 neither) and the shape of a span in a text's ``parts``."""
    value, count = span["value"], F.length(digits(span["value"]))
    before = F.lower(between(pieces, F.greatest(span["start"] - REACH, F.lit(0)), span["start"]))
    grouped = value.rlike(r"^\(?[0-9]{2,4}\)?(?:[ .-][0-9]{2,4}){2,4}$")
    dated = value.rlike(r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[.-][0-9]{1,2}[.-][0-9]{4}|[0-9]+(?:\.[0-9]+)?)$")
    mail = span["kind"] == "email"
    return {
        "format": vote(span["strict"] | grouped | mail, ~span["strict"] & (dated | ~mail & ~count.between(9, 15))),
        "gazetteer": vote(value.rlike(ENDINGS) & mail | value.rlike(PREFIXES) & ~mail, F.lit(False)),
        "context": vote(before.rlike(FOR), before.rlike(AGAINST)),
        "kind": F.when(mail, 1).otherwise(0),
        "digits": F.when(mail, -1).otherwise(F.least(count, F.lit(20))),
    }


VOTES = ("format", "gazetteer", "context")


def reliabilities(rows: Sequence[Row], rounds: int = 50) -> list[float]:
    """The probability that each row's spans are personal data, by expectation-maximisation over the votes.

    Each labeler has its own chance of each vote for personal data and for other strings. Both start from the
    assumption that it is right more often than not, which also counts as a few observations later.
    """
    belief = {1: {1: 6.0, 0: 3.0, -1: 1.0}, 0: {1: 1.0, 0: 3.0, -1: 6.0}}
    chance = {v: {c: {k: n / 10 for k, n in belief[c].items()} for c in belief} for v in VOTES}
    share, result = 0.5, [0.5] * len(rows)
    for _ in range(rounds):
        for i, row in enumerate(rows):
            yes, no = (math.prod(chance[v][c][row[v]] for v in VOTES) for c in (1, 0))
            result[i] = share * yes / (share * yes + (1 - share) * no)
        total = sum(r["count"] for r in rows)
        share = (1 + sum(p * r["count"] for p, r in zip(result, rows))) / (2 + total)
        for v in VOTES:
            for c in (1, 0):
                sums = dict(belief[c])
                for p, row in zip(result, rows):
                    sums[row[v]] += row["count"] * (p if c else 1 - p)
                chance[v][c] = {k: n / sum(sums.values()) for k, n in sums.items()}
    return result


def train_spans(docs: DataFrame, steps: int = 200, rate: float = 0.5) -> dict[str, dict[int, float]]:
    """Weights of the span classifier, per feature and value, from all spans of all documents.

    Half of the training weight goes to the spans, by frequency; the other half to the labelers' bare vote
    patterns, so that a corpus with only one sort of span still leaves a classifier that can say no.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = (docs.select(text.alias("text")).withColumn("strict", strict_spans(F.col("text")))
             .withColumn("spans", F.concat("strict", loose_spans(F.col("text"), F.col("strict")))).where(F.size("spans") > 0)
             .select(F.explode(let(parts(F.col("text")), lambda pieces: F.transform(
                 "spans", lambda s: F.struct(*[c.alias(k) for k, c in features(pieces, s).items()])))).alias("f")).select("f.*"))
    rows = sorted(spans.groupBy(*spans.columns).count().collect())
    plain = Row("format", "gazetteer", "context", "kind", "digits", "count")
    rows += [plain(f, g, c, k, -1 if k else 10, 0) for f in (-1, 0, 1) for g in (0, 1) for c in (-1, 0, 1) for k in (0, 1)]
    belief = reliabilities(rows)
    known = len(rows) - 36
    total = max(sum(r["count"] for r in rows[:known]), 1)
    mass = [r["count"] / total / 2 for r in rows[:known]] + [1 / 72] * 36
    names = spans.columns
    weights: dict[str, dict[int, float]] = {n: {r[n]: 0.0 for r in rows} for n in names}
    for _ in range(steps):
        slope = {n: {k: 0.0 for k in own} for n, own in weights.items()}
        for row, wanted, m in zip(rows, belief, mass):
            error = m * (1 / (1 + math.exp(-sum(weights[n][row[n]] for n in names))) - wanted)
            for n in names:
                slope[n][row[n]] += error
        for n in names:
            for k, s in slope[n].items():
                weights[n][k] -= rate * 4 * s
    return weights


def accepted(pieces: Column, span: Column, weights: dict[str, dict[int, float]], least: float = 0.9) -> Column:
    """Whether the classifier is at least that sure of a candidate; values it never saw speak neither way."""
    total = F.lit(0.0)
    for name, value in features(pieces, span).items():
        known = F.create_map(*[F.lit(x) for k, w in sorted(weights[name].items()) for x in (int(k), float(w))])
        total = total + F.coalesce(F.element_at(known, value), F.lit(0.0))
    return total >= math.log(least / (1 - least))


def with_spans(docs: DataFrame, weights: dict[str, dict[int, float]], strict: str, added: str) -> DataFrame:
    """``docs`` with two more columns: the strict spans of its ``text``, and those the classifier adds."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.withColumn(strict, strict_spans(text)).withColumn(added, loose_spans(text, F.col(strict)))
            .withColumn(added, F.when(F.size(added) == 0, F.col(added)).otherwise(
                let(parts(text), lambda pieces: F.filter(added, lambda s: accepted(pieces, s, weights))))))


def listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def of_kind(spans: Column | str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def find_personal_data(docs: DataFrame, weights: dict[str, dict[int, float]] | None = None) -> DataFrame:
    """Per document: ``doc_id``, counts per strict format, a checksum of those spans, and all ``spans``.

    Whole texts are searched; a missing text counts as empty. Spans are listed as ``kind:start:end`` in code
    points, by kind and then start.
    """
    found = with_spans(docs.select("doc_id", "text"), weights or train_spans(docs), "_strict", "_added").drop("text")
    both = F.flatten(F.array(*[F.array_sort(of_kind(F.concat("_strict", "_added"), k)) for k in KINDS]))
    return found.select("doc_id", *[F.size(of_kind("_strict", k)).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(listed(F.col("_strict")), 256).alias("base_sha256"), listed(both).alias("spans"))


def mask_personal_data(docs: DataFrame, weights: dict[str, dict[int, float]] | None = None) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; ``n_chars``, if present, follows."""
    found = with_spans(docs, weights or train_spans(docs), "_strict", "_added")

    def masked(spans: Column) -> Column:
        def joined(x: Column) -> Column:
            def piece(s: Column, i: Column) -> Column:
                done = F.when(i == 0, 0).otherwise(F.get(x["ends"], i - 1))
                return F.when(s["start"] >= done, F.concat(between(x["parts"], done, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")

            rest = between(x["parts"], F.element_at(x["ends"], -1), F.char_length("text"))
            return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

        ends = running(F.transform(spans, lambda s: s["end"]), F.greatest)
        return let(F.struct(ends.alias("ends"), parts(F.col("text")).alias("parts")), joined)

    some = F.size("_strict") + F.size("_added") > 0
    out = found.withColumn("_text", F.when(some, let(F.array_sort(F.concat("_strict", "_added")), masked)).otherwise(F.col("text")))
    columns = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(some, F.char_length("_text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return out.select(*[columns.get(c, F.col(c)).alias(c) for c in docs.columns])
