"""Find personal data in texts with DataFrame functions only.

Regular expressions propose spans, checksums confirm them (Luhn for payment
cards, mod 97 for bank accounts), and words shortly before a span raise its
score.  Everything is one column expression, so a document never leaves the
JVM and no rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm.common import table


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans, ``valid`` confirms the matched text, ``hint`` is
    a cheap test that a text can hold the kind at all.  ``score`` is that of a
    confirmed span; a context word in the 40 characters before it adds 0.3.
    With ``ahead``, the pattern takes one character only and looks ahead at the
    span, its first group: a span that is not confirmed then hides none that
    begins within it.
    """

    name: str
    pattern: str
    hint: str
    score: float
    context: str
    valid: Callable[[Column], Column] = lambda match: F.lit(True)
    ahead: bool = False


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """The Luhn checksum of the digits of ``match`` holds."""

    def add(total: Column, x: Column) -> Column:
        n = x["digit"] * F.when(x["odd"], 2).otherwise(1)
        return total + n - F.when(n > 9, 9).otherwise(0)

    marked = F.transform(F.split(F.reverse(digits(match)), ""), lambda c, i: F.struct(c.cast("int").alias("digit"), (i % 2 == 1).alias("odd")))
    return F.aggregate(marked, F.lit(0), add) % 10 == 0


def mod97(match: Column) -> Column:
    """The ISO 13616 remainder of a bank account number is 1."""

    def add(rest: Column, c: Column) -> Column:
        letter = c.rlike("[A-Z]")
        return F.when(letter, rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97

    bare = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substr(bare, F.lit(5)), F.substr(bare, F.lit(1), F.lit(4)))
    return F.aggregate(F.split(moved, ""), F.lit(0), add) == 1


def digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda match: F.length(digits(match)).between(low, high)


BYTE = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Countries by the length of their bank account numbers (ISO 13616, and countries that use its form without being registered).
ACCOUNT_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """Bank account numbers, each in the length of its country."""
    forms = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in ACCOUNT_COUNTRIES.items()]
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({'|'.join(forms)})(?![A-Za-z0-9]))[A-Z]"


# Repeated groups are possessive and runs start at their first character: the matches
# stay the same, but long runs need neither a deep stack nor quadratic time.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", 0.9, "mail|contact|write to"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", 0.6, r"\bip\b|host|server|address",
         lambda m: m.rlike(f"^{BYTE}(\\.{BYTE}){{3}}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", 0.7, "card|visa|credit|payment",
         lambda m: digit_count(12, 19)(m) & luhn(m)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.6, "phone|tel|call|mobile|fax", digit_count(9, 15)),
    Kind("iban", account_pattern(), "[A-Z]{2}[0-9]{2}", 0.9, "iban|account|bank", mod97, ahead=True),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]", 0.3, r"ssn|social security"),
)
BASE = ("email", "ip", "card", "phone")
CONTEXT_WIDTH = 40
BLOCK = 200


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time, also where ``use`` loops over it."""
    return F.transform(F.array(value), use)[0]


def part_length(part: Column) -> Column:
    return F.length(part["gap"]) + part["taken"]


def spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """All confirmed spans of one kind: structs of start, rank, kind, end, match and score."""
    pattern = F.lit(kind.pattern)
    # The text between two matches gives each match its position.
    parts = F.zip_with(F.split(text, kind.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(int(kind.ahead))), lambda gap, match: F.struct(
        gap.alias("gap"), match.alias("match"), F.when(match.isNull(), 0).otherwise(1 if kind.ahead else F.length(match)).alias("taken")))
    empty = F.array().cast("array<struct<start:int,match:string,before:string>>")

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        found = F.struct(start.alias("start"), part["match"].alias("match"), F.right(part["gap"], F.lit(CONTEXT_WIDTH)).alias("before"))
        return F.struct((state["at"] + part_length(part)).alias("at"),
                        F.when(part["match"].isNull(), state["found"]).when(kind.valid(part["match"]), F.concat(state["found"], F.array(found)))
                        .otherwise(state["found"]).alias("found"))

    def in_blocks(blocks: Column) -> Column:
        # An array grows by copying, so long ones are built block by block, each from its own start.
        sizes = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, part: total + part_length(part)))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda found, size: F.concat(found, F.array(F.element_at(found, -1) + size)))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), lambda block, start: F.aggregate(
            block, F.struct(start.alias("at"), empty.alias("found")), place, lambda state: state["found"])))

    placed = once(parts, lambda all_parts: once(F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_parts) / BLOCK).cast("int")),
        lambda n: F.slice(all_parts, n * BLOCK + 1, F.lit(BLOCK))), in_blocks))

    def scored(x: Column) -> Column:
        near = F.lower(x["before"]).rlike(kind.context)
        return F.struct(x["start"], F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                        (x["start"] + F.length(x["match"])).alias("end"), x["match"],
                        (F.lit(kind.score) + F.when(near, 0.3).otherwise(0.0)).alias("score"))

    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,match:string,score:double>>")
    return F.when(text.rlike(kind.hint), F.transform(placed, scored)).otherwise(none)


def personal_data(text: Column, kinds: tuple[Kind, ...] = KINDS, min_score: float = 0.5) -> Column:
    """Spans of personal data in ``text``, ordered by start, then by the order of ``kinds``.

    Positions count code points from 0, the end is exclusive.  A null or empty
    text has no spans.  Kinds are searched independently, so spans of different
    kinds may overlap.  Spans scoring below ``min_score`` are left out: a weak
    kind counts only beside its context words.
    """
    text = F.coalesce(text, F.lit(""))
    found = F.flatten(F.array(*[spans_of(text, kind, rank) for rank, kind in enumerate(kinds)]))
    return F.array_sort(F.filter(found, lambda x: x["score"] >= min_score))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document (``doc_id``, ``text``) with its ``found`` spans; other columns are ignored."""
    return docs.select("doc_id", personal_data(F.col("text")).alias("found"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts per kind, a digest of the four base kinds, and all spans."""
    found = find_personal_data(table(spark, tables_dir, "documents"))
    base = F.filter("found", lambda x: x["kind"].isin(*BASE))
    kinds = F.transform("found", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
