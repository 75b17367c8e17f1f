"""Personal data in texts, found with Spark's own string and array functions.

Regular expressions propose spans. Checksums confirm card and account numbers, and
words near a span raise its score; kinds without a checksum of their own, such as
national id numbers and credentials, need that to count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters on either side of a span in which context words count.
NEAR = 40
#: What a context word adds to a span's score, and the least score of a span that isn't kept always.
CONTEXT_SCORE, LEAST_SCORE = 0.3, 0.6
BLOCK = 128

#: Length of an international bank account number in each country.
ACCOUNT_LENGTHS = """
AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18
FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21
LY25 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SD18 SE24 SI19 SK24
SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20
""".split()
_ACCOUNTS = "|".join(rf"{x[:2]}[0-9]{{2}}(?:\x20?[A-Z0-9]){{{int(x[2:]) - 4}}}" for x in ACCOUNT_LENGTHS)

_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found, confirmed and scored."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    always: bool = True


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, x: total + x)


def running_totals(steps: Column) -> Column:
    """Inclusive running totals of an int array, in time near its length: by blocks, then within them."""

    def with_offsets(array: Column, sums: Column) -> Column:
        offsets = F.transform(sums, lambda _, i: _total(F.slice(sums, F.lit(1), i)))
        return _let(offsets, lambda before: F.transform(array, lambda _, i: F.get(before, (i / BLOCK).cast("int")) + _total(F.slice(array, (i / BLOCK).cast("int") * BLOCK + 1, i % BLOCK + 1))))

    def blocks(array: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), (F.size(array) / BLOCK).cast("int")), lambda k: _total(F.slice(array, k * BLOCK + 1, F.lit(BLOCK))))

    return _let(steps, lambda array: _let(blocks(array), lambda sums: with_offsets(array, sums)))


def _characters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits of a card number have a right check digit; other characters don't count."""
    digits = _characters(F.reverse(F.regexp_replace(number, "[^0-9]", "")))
    doubled = F.transform(digits, lambda c, i: c.cast("int") * (i % 2 + 1))
    return _total(F.transform(doubled, lambda x: F.when(x > 9, x - 9).otherwise(x))) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(_characters(moved), F.lit(0), step) == 1


def _digits_between(low: int, high: int) -> Callable[[Column], Column]:
    return lambda value: F.length(F.regexp_replace(value, "[^0-9]", "")).between(low, high)


#: The patterns begin only where a longer match can't, and give nothing back, so that long
#: runs of letters or digits take linear time; they match what the plain forms would.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda x: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda x: x.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$"), 0.6, "ip|address|host|server|login"),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])", passes_luhn, 0.8, "card|visa|credit|debit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _digits_between(9, 15), 0.7, "phone|tel|call|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNTS})(?![A-Za-z0-9])", passes_mod_97, 0.8, "iban|account|bank|konto|compte|cuenta", False),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda x: ~x.rlike("^(000|666|9)|-00-|-0000$"), 0.4, "ssn|social security|national id|tax id", False),
    Kind("credential", r"(?<![A-Za-z0-9])[A-Fa-f0-9]{32,128}+(?![A-Za-z0-9])", lambda x: F.lit(True), 0.4, "token|secret|password|passwd|credential|api.?key|access.?key", False),
)


def _found(text: Column, kind: Kind, order: int) -> Column:
    """The confirmed spans of one kind: positions come from the lengths of matches and of what lies between."""

    def spans(parts: Column) -> Column:
        hits, gaps = parts["hits"], parts["gaps"]
        steps = F.transform(hits, lambda hit, i: F.length(F.get(gaps, i)) + F.length(hit))

        def span(ends: Column, hit: Column, i: Column) -> Column:
            near = F.concat_ws(" ", F.right(F.get(gaps, i), F.lit(NEAR)), F.left(F.get(gaps, i + 1), F.lit(NEAR)))
            score = F.lit(kind.score) + F.when(near.rlike(rf"(?i)\b(?:{kind.context})"), CONTEXT_SCORE).otherwise(0.0)
            end = F.get(ends, i)
            return F.struct((end - F.length(hit)).alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind.name).alias("kind"), hit.alias("value"), F.least(score, F.lit(1.0)).alias("score"))

        return _let(running_totals(steps), lambda ends: F.transform(hits, lambda hit, i: span(ends, hit, i)))

    parts = F.struct(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hits"), F.split(text, kind.pattern, -1).alias("gaps"))
    confirmed = F.filter(_let(parts, spans), lambda x: kind.valid(x["value"]) & (F.lit(kind.always) | (x["score"] >= LEAST_SCORE)))
    return F.when(text.rlike(kind.pattern), confirmed)


def find_personal_data(documents: DataFrame, text: str = "text", output: str = "found") -> DataFrame:
    """Add an array of the personal data in each whole text, in order of position.

    Each element has ``start, order, end, kind, value, score``: code-point positions
    with the end exclusive, and the kind's place in ``KINDS``. Matches of one kind
    don't overlap; different kinds may. Null and empty texts give an empty array. All
    other columns stay; one named like the output is replaced.
    """
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string,score:double>>")
    apart = "_" * (1 + max((len(c) for c in documents.columns), default=0))  # longer than any name in use
    columns = [f"{apart}{kind.name}" for kind in KINDS]
    value = F.coalesce(F.col(text), F.lit(""))
    found = documents.withColumns({name: _found(value, kind, i) for i, (name, kind) in enumerate(zip(columns, KINDS, strict=True))})
    joined = F.array_sort(F.concat(*(F.coalesce(F.col(name), none) for name in columns)))
    return found.withColumn(output, joined).drop(*columns)
