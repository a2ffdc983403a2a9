"""Find personal data: patterns propose spans, checksums confirm them, context words move their score.

Everything is a column expression, so texts stay in the JVM. Every pattern uses
possessive repetition with a guarded start: matching time is linear in the text, and
long runs of digits or letters need no recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.llm.storage import table


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``needs`` is a character every match contains, which skips most texts cheaply.
    ``score`` is the trust in a match by itself; a context word shortly before it adds
    ``CONTEXT_GAIN``. Matches below ``MIN_SCORE`` are not reported.
    """

    name: str
    pattern: str
    context: str
    score: float
    needs: str = ""


LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    # Starts are checked after the first character, so that most positions fail on it at once.
    # A local part starts where its run of characters starts or where the match before ended.
    Kind("email", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "mail|contact|write", 0.8, "@"),
    Kind("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}+", r"\bip\b|address|host|server|login", 0.6, "."),
    # A whole chain of digits with single separators between them, 14 to 19 digits long.
    Kind("card", r"[0-9](?<![0-9]{2})(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
         "card|visa|credit|debit|payment", 0.7),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "phone|call|tel|mobile|fax", 0.6, "+"),
    Kind("iban", r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}[A-Z0-9]{11,30}+(?![A-Za-z0-9])", "iban|account|bank", 0.8),
    Kind("ssn", r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"social|\bssn\b|security", 0.3, "-"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.2
SUMMED_TOGETHER = 64
MIN_SCORE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn checksum of a string of digits."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Mod-97 checksum of an account number: country and check digits moved last, letters as 10 to 35."""
    moved = F.concat(F.substring(iban, F.lit(5), F.length(iban)), F.substring(iban, F.lit(1), F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        letter = F.ascii(char) - 55
        return F.when(letter >= 10, rest * 100 + letter).otherwise(rest * 10 + F.ascii(char) - 48) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c))) == 1


def _valid(kind: Kind, value: Column) -> Column:
    if kind.name == "ip":
        short = lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3
        return F.forall(F.split(value, r"\."), lambda part: short(part) & (F.right(part, F.lit(3)).cast("int") <= 255))
    if kind.name == "card":
        return passes_luhn(_digits(value))
    if kind.name == "phone":
        return F.length(_digits(value)).between(10, 15)
    if kind.name == "iban":
        return passes_mod97(value)
    return F.lit(True)


EMPTY = "array<struct<start:int,rank:int,end:int,kind:string,value:string,score:double>>"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def running_sums(numbers: Column) -> Column:
    """Sum of an array up to each of its places, in time that hardly grows faster than the array."""
    def add(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda total, value: total + value)

    firsts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(SUMMED_TOGETHER))
    return _with(F.transform(firsts, lambda first: F.slice(numbers, first, SUMMED_TOGETHER)), lambda blocks: _with(
        F.transform(blocks, add), lambda sums: F.flatten(F.transform(blocks, lambda block, i: _with(
            add(F.slice(sums, F.lit(1), i)),
            lambda before: F.transform(block, lambda _, j: before + add(F.slice(block, F.lit(1), j + 1))))))))


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed matches of one kind. Positions add up from the texts between the matches."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    steps = F.zip_with(  # one more gap than matches: the last step has no value and goes below
        gaps, found,
        lambda gap, value: F.struct(F.length(gap).alias("skip"), F.length(value).alias("size"), value.alias("value"),
                                    F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before")),
    )

    def place(step: Column, end: Column) -> Column:
        score = F.lit(kind.score) + F.when(F.lower(step["before"]).rlike(kind.context), CONTEXT_GAIN).otherwise(0.0)
        return F.struct((end - step["size"]).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), step["value"].alias("value"), score.alias("score"))

    sizes = lambda steps: F.transform(steps, lambda step: step["skip"] + F.coalesce(step["size"], F.lit(0)))
    placed = _with(steps, lambda steps: F.zip_with(steps, _with(sizes(steps), running_sums), place))
    kept = F.filter(placed, lambda s: s["value"].isNotNull() & (s["score"] >= MIN_SCORE) & _valid(kind, s["value"]))
    return F.when(F.contains(text, F.lit(kind.needs)), kept).otherwise(F.array().cast(EMPTY))


def find_personal_data(text: Column) -> Column:
    """All spans of a text, by start and then by kind as listed in ``KINDS``.

    Each has ``start``, ``end`` (code points, end exclusive), ``kind``, ``value`` and
    ``score``. NULL counts as empty text and has no spans.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans(text, kind, rank) for rank, kind in enumerate(KINDS)]))


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts per kind, a digest of the pattern-defined spans, and all spans."""
    found = table(spark, data_dir, "documents").select("doc_id", find_personal_data(F.col("text")).alias("found"))
    of_kinds = lambda *names: F.filter("found", lambda span: span["kind"].isin(*names))
    counts = [F.size(of_kinds(name)).cast("long").alias(f"n_{name}") for name in BASE_KINDS]
    return found.select(
        "doc_id", *counts,
        F.sha2(_listing(of_kinds(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        _listing(F.col("found")).alias("spans"),
    )
