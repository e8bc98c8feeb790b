"""Personal data in texts: patterns propose spans, checksums confirm them, and the
words before a span adjust its score.

All of it is DataFrame code.  ``regexp_extract_all`` gives the matches of a
pattern and ``split`` the text between them; adding up both lengths gives each
match's position, and the text before a match is its context.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flowyard.sources.tables import read_table

_DIGIT_VALUES = "0123456789"
_CONTEXT_CHARS = 40


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def ip_parts_in_range(value: Column) -> Column:
    """Every part is at most 255, leading zeros aside."""
    return ~value.rlike(r"(^|\.)0*(25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}|[1-9][0-9]{3,})(\.|$)")


def luhn_valid(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum, doubling every second digit from the right, ends in 0."""
    digits = _digits(value)
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                                                          d.cast("int") + 1)))
    total = F.aggregate(each, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0)))
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def phone_length(value: Column) -> Column:
    """9 to 15 digits."""
    return F.length(_digits(value)).between(9, 15)


def iban_valid(value: Column) -> Column:
    """15 to 34 characters whose number, letters counting 10 to 35 and the first four
    characters moved to the end, leaves 1 when divided by 97."""
    bare = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substr(bare, F.lit(5)), F.substring(bare, 1, 4))
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).when(
        c.between("0", "9"), (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97))
    return F.when(F.length(bare).between(15, 34), rest == 1).otherwise(False)


# How long an IBAN is in each country, the country's two letters included.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Group 1 is an IBAN of its country's length, or a whole run for other countries.

    Only the country's letters are consumed, so what follows a start that
    turns out to be none is still searched.
    """
    known = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\\x20?[A-Z0-9]){{{length - 4}}}"
                     for length, countries in _IBAN_LENGTHS.items())
    listed = "|".join(_IBAN_LENGTHS.values()).replace(" ", "|")
    other = rf"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}+"
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?=({known}|{other})(?![A-Za-z0-9]))[A-Z]{{2}}"


@dataclass(frozen=True)
class Kind:
    """One sort of personal data.

    The patterns take possessive runs and start only where a run of their
    first characters starts.  That finds the same matches as without, in time
    proportional to the text and with no recursion on very long runs.
    """

    name: str
    pattern: str
    words: str  # context that makes the reading likelier
    base: float  # score without such context
    valid: object = None
    ahead: bool = False  # the value is group 1, which reaches past the match


KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "mail|contact|write|@", 0.9),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|address|host|server|login", 0.6,
         ip_parts_in_range),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "card|visa|credit|payment|karte|carte|tarjeta", 0.7, luhn_valid),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "phone|call|tel|mobile|fax|ring", 0.7, phone_length),
    Kind("iban", _iban_pattern(), "iban|bank|account|konto|compte|cuenta", 0.8, iban_valid, ahead=True),
]
BASE_KINDS = [k.name for k in KINDS[:4]]
_SPAN = "struct<kind:string,start:bigint,end:bigint,score:double>"


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind in text order: kind, start, end, score.

    Positions count characters from 0, the end not included.  A match that
    fails its check is dropped and its text isn't searched again, unless the
    kind looks ahead.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(int(kind.ahead)))
    between = F.split(text, kind.pattern, -1)
    # After each match: the position reached and the spans so far.
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        value, gap = pair["value"], pair["gap"]
        begins = state["at"] + F.length(gap)
        ends = begins + F.length(value)
        near = F.lower(F.right(gap, F.lit(_CONTEXT_CHARS))).rlike(kind.words)
        span = F.struct(F.lit(kind.name).alias("kind"), begins.alias("start"), ends.alias("end"),
                        F.when(near, F.lit((1 + kind.base) / 2)).otherwise(F.lit(kind.base)).alias("score"))
        valid = F.lit(True) if kind.valid is None else kind.valid(value)
        reached = ends
        if kind.ahead:
            reached = begins + 2
            last = F.get(state["spans"], F.size(state["spans"]) - 1)["end"]
            valid &= begins >= F.coalesce(last, F.lit(0))
        return F.struct(reached.alias("at"),
                        F.when(valid, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    return F.when(text.rlike(kind.pattern), F.aggregate(pairs, start, add)["spans"]) \
        .otherwise(F.array().cast(f"array<{_SPAN}>"))


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id and one array of spans per kind.

    A null text is empty and has no spans.  Repeated rows give repeated results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), *[spans_of(text, kind).alias(kind.name) for kind in KINDS])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and scores of the personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(kinds: list[str]) -> Column:
        spans = F.concat(*[F.col(k) for k in kinds])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[F.size(k).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(BASE_KINDS), 256).alias("base_sha256"), listed([k.name for k in KINDS]).alias("spans"),
        F.transform(F.concat(*[F.col(k.name) for k in KINDS]), lambda s: s["score"]).alias("scores"))
