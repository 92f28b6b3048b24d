"""Find personal data and credentials in texts.

Mail and network addresses, payment cards and phone numbers follow fixed forms. Credentials do not, so their recognition is
learned without labelled examples. Labelers look at every long string that holds a digit: at its form, at known beginnings,
at words and signs in front of it. Each votes for, against or not at all. Expectation-maximisation over the counts of vote
patterns estimates how reliable each labeler is and how likely each pattern is a credential, and a naive Bayes classifier on
the string's form and surroundings learns from that and decides.

Texts are searched by column expressions. Only counts of patterns, of which there are a few thousand at most, reach the
driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hospflow.llm.expressions import let
from hospflow.llm.tables import stored

_LOCAL = "A-Za-z0-9._%+-"
#: Per kind: what a text must hold at all, and the form. Look-behinds keep a long run of such characters from being tried
#: from each of its places, and repeats of several parts give nothing back (`++`), which would take stack for each of them.
#: The matches are the same without either.
_FORMS = {
    "email": ("@", rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){12}", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = (*_FORMS, "secret")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

_STRING = "A-Za-z0-9_+/=-"
_STRINGS = rf"(?<![{_STRING}])(?=[A-Za-z_+/=-]*+[0-9])[{_STRING}]{{12,}}"
#: Words that announce a credential, and how credentials of well-known services begin.
_ANNOUNCING = "(?i)(?:token|secret|passw|api|key|auth|credential|bearer)"
_BEGINNINGS = r"^(?:gh[pousr]_|sk[-_]|pk[-_]|AKIA|AIza|xox[abp]-|eyJ)"
_LEAST_CHANCE = 0.9
#: Matches of a text whose places are added up together.
_BLOCK = 256


def _matches(text: Column, form: str) -> Column:
    """Matches from left to right: `start`, `end` (code points, end exclusive), `value`, and up to 24 characters `before`.

    Places add up block by block, since appending to one list copies all that it holds.
    """
    def place(parts: Column) -> Column:
        gaps, values = parts["gaps"], parts["values"]
        size = F.transform(values, lambda value, at: F.length(F.get(gaps, at)) + F.length(value))
        firsts = F.sequence(F.lit(0), F.size(values), F.lit(_BLOCK))

        def add_block(ends: Column, length: Column) -> Column:
            return F.array_append(ends, F.element_at(ends, -1) + length)

        def starts(sizes: Column) -> Column:
            lengths = F.transform(firsts, lambda first: F.aggregate(F.slice(sizes, first + 1, F.lit(_BLOCK)), F.lit(0), lambda total, one: total + one))
            return F.aggregate(lengths, F.array(F.lit(0)), add_block)

        def add(first: Column) -> Callable[[Column, Column], Column]:
            def one(state: Column, value: Column) -> Column:
                gap = F.get(gaps, first + F.size(state["found"]))
                start = state["end"] + F.length(gap)
                end = start + F.length(value)
                return F.struct(end.alias("end"), F.array_append(state["found"], F.struct(start.alias("start"), end.alias("end"), value.alias("value"), F.right(gap, F.lit(24)).alias("before"))).alias("found"))
            return one

        nothing = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>").alias("found")
        return let(let(size, starts), lambda ends: F.flatten(F.transform(firsts, lambda first, at: F.aggregate(
            F.slice(values, first + 1, F.lit(_BLOCK)), F.struct(F.get(ends, at).alias("end"), nothing), add(first), lambda state: state["found"]))))

    return let(F.struct(F.split(text, form).alias("gaps"), F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("values")), place)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second from the right doubled, add up to a multiple of ten."""
    def worth(at: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - at, F.lit(1)).cast("int")
        return F.when(at % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, at: total + worth(at)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return let(_digits(value), lambda digits: F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(F.lit(False)))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _fixed_forms(text: Column) -> Column:
    """Spans of the four fixed forms, by kind and then by place."""
    def of(kind: str) -> Column:
        sign, form = _FORMS[kind]
        found = F.transform(F.filter(_matches(text, form), lambda span: _valid(kind, span["value"])), lambda span: F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end")))
        return F.when(text.rlike(sign), found).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int>>"))

    return F.concat(*map(of, _FORMS))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, "+").when(no, "-").otherwise("0")


def _candidates(text: Column) -> Column:
    """Long strings with a digit: place, the labelers' votes, and form and surroundings as short codes."""
    def describe(span: Column) -> Column:
        value, before = span["value"], span["before"]
        size = F.length(value)
        figures = F.length(_digits(value))
        assigned, spoken = before.rlike(r"[=:]\s*[\"'`]?$"), before.rlike(r"(?:^|\p{L}[.,]?)\s*$")
        votes = F.concat(
            _vote(value.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$") | ((size >= 20) & value.rlike("[A-Z]") & value.rlike("[a-z]")), (figures == size) | value.rlike(r"^[0-9-]+$|^\p{L}+[0-9]{1,4}$")),
            _vote(value.rlike(_BEGINNINGS), F.lit(False)),
            _vote(before.rlike(_ANNOUNCING), F.lit(False)),
            _vote(assigned, spoken),
            _vote(value.rlike(r"(?<![0-9])(?:[0-9]++[A-Za-z]++){4}"), ~value.rlike(r"[0-9][A-Za-z]+[0-9]")))
        form = F.concat_ws(
            "|", F.least(F.floor(F.log2(size)), F.lit(7)), F.floor(3 * figures / size), value.rlike("[A-Z]"), value.rlike("[_+/=-]"),
            F.when(assigned, "assigned").when(spoken, "spoken").otherwise("other"))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), votes.alias("votes"), form.alias("form"))

    return F.when(text.rlike("[0-9]"), F.transform(_matches(text, _STRINGS), describe)).otherwise(F.array().cast("array<struct<start:int,end:int,votes:string,form:string>>"))


def estimate_chances(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """How likely a candidate with each vote pattern is a credential, from how often the patterns occur.

    A pattern has one of + - 0 per labeler. Votes are taken as independent given the truth. Each labeler starts out as
    right four times in five, with the weight of a few candidates, so that a small corpus gives sensible results too.
    """
    labelers = range(max(map(len, patterns), default=0))
    right = {(at, truth, vote): 0.8 if (vote == "+") == truth else 0.2 for at in labelers for truth in (True, False) for vote in "+-"}
    share, chances = 0.5, {}
    for _ in range(rounds):
        for votes in patterns:
            odds = math.log(share / (1 - share)) + sum(math.log(right[at, True, vote] / right[at, False, vote]) for at, vote in enumerate(votes) if vote != "0")
            chances[votes] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
        seen: defaultdict[tuple, float] = defaultdict(float)
        for votes, count in patterns.items():
            for at, vote in enumerate(votes):
                seen[at, True, vote] += count * chances[votes]
                seen[at, False, vote] += count * (1 - chances[votes])
        for at, truth, vote in right:
            agrees = (vote == "+") == truth
            right[at, truth, vote] = (seen[at, truth, vote] + (4 if agrees else 1)) / (seen[at, truth, "+"] + seen[at, truth, "-"] + 5)
        share = (sum(count * chances[votes] for votes, count in patterns.items()) + 1) / (sum(patterns.values()) + 2)
    return chances


def train_classifier(counts: dict[tuple[str, str], int]) -> list[str]:
    """The forms that are credentials, from counts by votes and form: naive Bayes on the parts of a form."""
    patterns: defaultdict[str, int] = defaultdict(int)
    for (votes, _), count in counts.items():
        patterns[votes] += count
    chances = estimate_chances(patterns)
    yes: defaultdict[tuple, float] = defaultdict(float)
    no: defaultdict[tuple, float] = defaultdict(float)
    for (votes, form), count in counts.items():
        for part in ("", *enumerate(form.split("|"))):
            yes[part] += count * chances[votes]
            no[part] += count * (1 - chances[votes])

    def odds(form: str) -> float:
        prior = math.log((yes[""] + 1) / (no[""] + 1))
        return prior + sum(math.log((yes[part] + 0.5) / (yes[""] + 2) / ((no[part] + 0.5) / (no[""] + 2))) for part in enumerate(form.split("|")))

    return sorted(form for form in {form for _, form in counts} if odds(form) >= math.log(_LEAST_CHANCE / (1 - _LEAST_CHANCE)))


def find_personal_data(docs: DataFrame, *, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per document with the columns in `keep` and `spans`, an array of `kind`, `start` and `end`.

    Places count code points of the original text, `end` is exclusive. Spans come by kind in the order of `KINDS`, then by
    place. Credentials (`secret`) never overlap other spans. Null and empty texts have none; repeated rows are searched
    each for itself.
    """
    rows = docs.select(F.struct(*keep).alias("kept"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = stored(rows.select("kept", _fixed_forms(F.col("text")).alias("fixed"), _candidates(F.col("text")).alias("candidates")), "personal-data")
    counts = found.select(F.explode("candidates").alias("one")).groupBy("one.votes", "one.form").count()
    forms = train_classifier({(row["votes"], row["form"]): row["count"] for row in counts.collect()})

    def secret(one: Column) -> Column:
        apart = ~F.exists("fixed", lambda span: (span["start"] < one["end"]) & (one["start"] < span["end"]))
        return one["form"].isin(forms) & apart

    secrets = F.transform(F.filter("candidates", secret), lambda one: F.struct(F.lit("secret").alias("kind"), one["start"].alias("start"), one["end"].alias("end")))
    return found.select("kept.*", F.concat("fixed", secrets).alias("spans"))
