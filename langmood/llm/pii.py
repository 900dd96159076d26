"""Find personal data in text: patterns propose, checksums confirm, context weighs.

Each kind has a pattern, a validator over the matched text and a score to
which a nearby context word adds. Matches that reach ``THRESHOLD`` are
spans. All of it is column expressions: no text leaves the JVM or its task.

Patterns use possessive quantifiers, so they run in linear time and constant
stack on any text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from langmood.llm.expressions import let

THRESHOLD = 0.5
CONTEXT_BONUS = 0.3
#: Characters before a match in which a context word counts.
CONTEXT_CHARS = 40

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"


class Kind(NamedTuple):
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    #: Text that any match contains; a cheap test before the pattern runs.
    needs: str | None = None


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _card(match: Column) -> Column:
    return let(_digits(match), lambda d: F.length(d).between(12, 19) & F.call_function("luhn_check", d))


def _iban(match: Column) -> Column:
    """ISO 7064 mod 97 of the number with its first four characters moved last."""
    compact = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.regexp_extract_all(moved, F.lit("[0-9A-Z]"), F.lit(0)), F.lit(0), step) == 1


#: Lengths of account numbers by country, so that a match ends where the number does.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Numbers in groups of four; those of unlisted countries may have any length."""

    def rest(length: int) -> str:
        groups, last = divmod(length - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{last}}}" if last else "")

    end = "(?![A-Za-z0-9])"
    listed = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}{rest(length)}{end}" for length, countries in _IBAN_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{listed}|[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?{end})"


#: In the order in which spans that start together are listed.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.7, "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.6, r"\bip\b|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card, 0.6, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), 0.6, "phone|call|tel|fax|mobile", "+"),
    Kind("iban", _iban_pattern(), _iban, 0.6, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 0.3, r"\bssn\b|social security", "-"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _spans_of(text: Column, rank: int, kind: Kind) -> Column:
    """Spans of one kind: the text between the matches tells where they lie."""
    none = F.array().cast(f"array<{_SPAN}>")

    def place(found: Column, between: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(between[i])
            end = start + F.length(found[i])
            near = F.right(between[i], F.lit(CONTEXT_CHARS)).rlike(f"(?i){kind.context}")
            score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score"))
            good = kind.valid(found[i]) & (score >= THRESHOLD)
            return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, step, lambda state: state["spans"])

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    if kind.needs:
        matches = F.when(F.contains(text, F.lit(kind.needs)), matches).otherwise(F.array().cast("array<string>"))
    return let(matches, lambda found: F.when(F.size(found) > 0, let(F.split(text, kind.pattern, -1), lambda between: place(found, between))).otherwise(none))


def find_pii(text: Column) -> Column:
    """Spans (start, rank, end, kind, score) in code points, by start, then kind.

    ``end`` is exclusive. Null and empty text have none. Spans of different
    kinds may overlap.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.array_sort(F.concat(*(_spans_of(text, rank, kind) for rank, kind in enumerate(KINDS))))


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets."""

    def step(state: Column, span: Column) -> Column:
        before = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        shown = F.when(span["start"] >= state["at"], F.concat(before, F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], F.array(shown)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    joined = F.aggregate(spans, start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1)))
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def mask_pii(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with personal data in ``text`` masked.

    Null text stays null; a column ``n_chars``, if any, follows the new text.
    """
    masked = let(find_pii(F.col("text")), lambda spans: mask(F.col("text"), spans))
    out = docs.withColumn("text", masked)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def pii_spans(docs: DataFrame) -> DataFrame:
    """Each document's counts by kind and its spans as ``kind:start:end`` texts.

    Every row of ``docs`` gives one row, repeated rows and null ids too.
    """
    found = docs.select("doc_id", F.explode(F.array(find_pii(F.col("text")))).alias("found"))
    counts = [F.size(_of_kind(F.col("found"), kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = _listed(_of_kind(F.col("found"), *BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def corpus_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"))
