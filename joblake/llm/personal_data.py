"""Personal data by weak supervision, with DataFrame functions only.

Patterns cut candidate spans out of every text.  Three labelers look at each
candidate: a regular expression for a complete known format, a gazetteer of
words and number prefixes, and the words just before the span.  None is always
right, so expectation-maximisation estimates from their agreement how reliable
each one is and how likely each pattern of votes means personal data.  These
estimates then train the final classifier, a naive Bayes model on the votes and
on features of the span, and spans it accepts are reported.

Spans of the four well-defined kinds (e-mail address, IP address, payment card,
international phone number) are always reported; they also serve the estimates.
Only counts per pattern of votes and features reach the driver, of which there
are a fixed number.

Null texts count as empty and have no spans.  Positions count code points, ends
are exclusive.  Repeated rows and rows with equal or null ids keep their own rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblake.llm.common import text_or_empty
from joblake.session import cut

#: Patterns whose possessive quantifiers and left boundaries keep the search linear in long runs.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Numbers in groups and names after a title: personal data or not, by their surroundings.
NUMBER = r"(?<![0-9A-Za-z+.,$-])\(?[0-9]{2,4}\)?[\x20.-][0-9]{2,4}[\x20.-][0-9]{3,5}(?![0-9A-Za-z.,-])"
PERSON = r"\b(?:Mr|Mrs|Ms|Dr|Prof)\.?\x20[A-Z][a-z]+(?:\x20[A-Z][a-z]+)?"
BASE = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
FURTHER = {"number": NUMBER, "person": PERSON}
KINDS = (*BASE, *FURTHER)

IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
KNOWN_FORMAT = (
    r"^(?:[^@\x20]+@[^@\x20]+\.[A-Za-z]{2,}|(?:[0-9]{1,3}\.){3}[0-9]{1,3}|[0-9]{4}(?:[\x20-]?[0-9]{4}){3}"
    r"|\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?(?:[\x20.-]?[0-9]{2,4}){2,3}|[0-9]{3}-[0-9]{2}-[0-9]{4}"
    r"|\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|(?:Mr|Mrs|Ms|Dr|Prof)\.?\x20[A-Z][a-z]+\x20[A-Z][a-z]+)$"
)
#: Endings of mail hosts, private networks, first digits of cards, country codes, and frequent given names.
GAZETTEER = (
    r"(?:\.(?:com|org|net|edu|gov|de|fr|es|uk|io)$|^(?:10|127|172|192)\.|^(?:4|5[1-5]|3[47]|6011)[0-9\x20-]+$"
    r"|^\+(?:1|33|34|44|49|65|7|86|91)[^0-9]|^\(?(?:800|888|877|555)\)?[\x20.-]"
    r"|\x20(?:Anna|Carlos|David|Elena|Emma|Hans|James|Jean|John|Laura|Maria|Marie|Michael|Peter|Robert|Sarah|Thomas)\b)"
)
CONTEXT = (
    r"(?i)\b(?:e-?mail|mail|contact|phone|tel|telephone|mobile|cell|call|fax|card|visa|ssn|social\x20security|passport"
    r"|address|name|dear|signed|host|server|ip|id|nr|numéro|telefon|teléfono|nombre|nom)\b[^A-Za-z0-9]*(?:\w+[^A-Za-z0-9]+){0,2}$"
)
NEARBY = 40
ROUNDS = 50


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Sums, maxima or the like of an array's values from the first up to each.

    Every step combines each value with the one twice as far back as the step before did.
    """
    steps = F.filter(F.array(*(F.lit(1 << i) for i in range(31))), lambda s: s < F.size(values))
    return F.aggregate(steps, values, lambda done, step: F.transform(
        done, lambda x, i: F.when(i < step, x).otherwise(combine(x, F.get(done, i - step)))))


def matches(text: Column, pattern: str) -> Column:
    """``array<struct<value, start, end, before>>`` of the leftmost matches that do not overlap.

    The pieces between the matches give the positions, and with the matches
    also the ``NEARBY`` characters ``before`` each one.
    """
    whole = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    parts = F.filter(whole, lambda x: x["value"].isNotNull())  # after the last match is a gap only

    def placed(parts: Column, ends: Column, tails: Column) -> Column:
        def span(x: Column, i: Column) -> Column:
            # No match is shorter than five characters, so that eight of them reach far enough back.
            back = F.concat(F.array_join(F.slice(tails, F.greatest(F.lit(1), i - 7), F.least(i, F.lit(8))), ""), F.right(x["gap"], F.lit(NEARBY)))
            end = F.get(ends, i)
            return F.struct(x["value"].alias("value"), (end - F.length(x["value"])).alias("start"), end.alias("end"),
                            F.right(back, F.lit(NEARBY)).alias("before"))

        return F.transform(parts, span)

    def named(parts: Column) -> Column:
        lengths = F.transform(parts, lambda x: F.length(x["gap"]) + F.length(x["value"]))
        tails = F.transform(parts, lambda x: F.right(F.concat(x["gap"], x["value"]), F.lit(NEARBY)))
        bound = F.array(F.struct(running(lengths, lambda a, b: a + b).alias("ends"), tails.alias("tails")))
        return F.get(F.transform(bound, lambda b: placed(parts, b["ends"], b["tails"])), F.lit(0))

    none = F.array().cast("array<struct<value:string,start:int,end:int,before:string>>")
    return F.when(text.rlike(pattern), F.get(F.transform(F.array(parts), named), F.lit(0))).otherwise(none)


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a number of digits is right."""
    numbers = F.split(F.reverse(digits), "(?<=.)(?=.)").cast("array<int>")
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def is_well_formed(kind: str, value: Column) -> Column:
    """What the pattern of a kind leaves to check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _candidates_of_kind(text: Column, number: int, kind: str, pattern: str) -> Column:
    good = F.filter(matches(text, pattern), lambda s: is_well_formed(kind, s["value"]))
    return F.transform(good, lambda s: F.struct(
        s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end"),
        s["value"].rlike(KNOWN_FORMAT).alias("by_format"), s["value"].rlike(GAZETTEER).alias("by_gazetteer"),
        s["before"].rlike(CONTEXT).alias("by_context"),
        F.least(F.lit(4), F.length(F.regexp_replace(s["value"], r"[^\x20.-]", ""))).alias("separators"),
        F.least(F.lit(5), ((s["end"] - s["start"]) / 5).cast("int")).alias("length_class"),
    ))


def _candidates(text: Column) -> Column:
    """All candidates of a text with their votes and features, by start and kind."""
    kinds = enumerate((BASE | FURTHER).items())
    return F.array_sort(F.concat(*(_candidates_of_kind(text, n, kind, pattern) for n, (kind, pattern) in kinds)))


VOTES = ("by_format", "by_gazetteer", "by_context")
FEATURES = (*VOTES, "separators", "length_class")


def estimate_votes(counts: dict[tuple, int], rounds: int = ROUNDS) -> dict[tuple, float]:
    """Expectation-maximisation: the probability of personal data for each pattern of votes.

    Each labeler has one rate of voting yes on personal data and one on other
    spans.  The start says that a majority is probably right.
    """
    total = sum(counts.values())
    positive = {v: 0.9 if sum(v) >= 2 else 0.1 for v in counts}
    for _ in range(rounds if total else 0):
        sure = sum(counts[v] * p for v, p in positive.items())
        prior = (sure + 1) / (total + 2)
        rates = []
        for i in range(len(VOTES)):
            yes = sum(counts[v] * p for v, p in positive.items() if v[i])
            no = sum(counts[v] * (1 - p) for v, p in positive.items() if v[i])
            rates.append(((yes + 1) / (sure + 2), (no + 1) / (total - sure + 2)))
        for v in counts:
            a, b = prior, 1 - prior
            for voted, (on_data, on_other) in zip(v, rates):
                a *= on_data if voted else 1 - on_data
                b *= on_other if voted else 1 - on_other
            positive[v] = a / (a + b)
    return positive


def train_classifier(rows: list[tuple[tuple, int]], positive: dict[tuple, float]) -> tuple[float, dict]:
    """Naive Bayes on estimated labels: the prior's log odds, and log odds per feature and value."""
    yes, no, total = {}, {}, [0.0, 0.0]
    for features, n in rows:
        p = positive[features[: len(VOTES)]]
        total[0] += n * p
        total[1] += n * (1 - p)
        for name, value in zip(FEATURES, features):
            yes[name, value] = yes.get((name, value), 0.0) + n * p
            no[name, value] = no.get((name, value), 0.0) + n * (1 - p)
    weights = {k: math.log((yes[k] + 1) / (total[0] + 2)) - math.log((no[k] + 1) / (total[1] + 2)) for k in yes}
    return math.log((total[0] + 1) / (total[1] + 1)), weights


def _score(span: Column, prior: float, weights: dict) -> Column:
    total = F.lit(prior)
    for (name, value), weight in sorted(weights.items()):
        total = total + F.when(span[name] == value, weight).otherwise(0.0)
    return total


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``id, spans``, an array of ``kind, start, end, score`` by start and kind."""
    found = cut(docs.select(F.col(doc_id).alias("id"), _candidates(text_or_empty(text)).alias("candidates")))
    patterns = found.select(F.inline("candidates")).groupBy(*FEATURES).count().collect()
    rows = [(tuple(r[f] for f in FEATURES), r["count"]) for r in patterns]
    votes: dict[tuple, int] = {}
    for features, n in rows:
        votes[features[: len(VOTES)]] = votes.get(features[: len(VOTES)], 0) + n
    prior, weights = train_classifier(rows, estimate_votes(votes))
    names = F.array(*map(F.lit, KINDS))
    scored = F.transform("candidates", lambda s: F.struct(
        names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        (1 / (1 + F.exp(-_score(s, prior, weights)))).alias("score")))
    # Candidates are in order, so a span meets a known one if one before it ends after its start, or one after it starts before its end.
    is_base, end_of_text = (lambda s: s["kind"] < len(BASE)), F.lit(2**31 - 1)
    last_end = running(F.transform("candidates", lambda s: F.when(is_base(s), s["end"]).otherwise(0)), F.greatest)
    next_start = F.reverse(running(F.reverse(F.transform("candidates", lambda s: F.when(is_base(s), s["start"]).otherwise(end_of_text))), F.least))
    around = found.select("id", scored.alias("scored"), last_end.alias("last_end"), next_start.alias("next_start"))
    spans = F.filter("scored", lambda s, i: s["kind"].isin(*BASE) | (
        (s["score"] >= 0.5) & (F.get("last_end", i) <= s["start"]) & (F.get("next_start", i) >= s["end"])))
    return around.select("id", spans.alias("spans"))
