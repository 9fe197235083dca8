"""Personal data in text: patterns propose spans, checksums confirm them, context adjusts the score.

Everything is a column expression, so a scan of the texts is the whole plan. Positions are
counted in code points, and the end of a span is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.columns import keeps_columns

#: Code points on each side of a span in which context words count.
CONTEXT_CHARS = 48
#: Spans of the kinds that need support are kept from this score on.
LEAST_SCORE = 0.5
_RUN = 256


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. Without `certain`, a span needs LEAST_SCORE to stay.

    sign is a character that every match holds ("0": any digit); texts without it are passed over.
    """

    name: str
    sign: str
    pattern: str
    prior: float
    context: str
    valid: Callable[[Column], Column] = lambda value: F.lit(True)
    certain: bool = True


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))


def _mod_97(value: Column) -> Column:
    """The check of account numbers: first four characters last, letters as 10 to 35, remainder 1."""
    packed = F.replace(value, F.lit(" "), F.lit(""))
    values = F.transform(F.split(F.concat(F.substr(packed, F.lit(5)), F.substring(packed, 1, 4)), ""),
                         lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1)
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


# Possessive parts and look-behinds keep long runs of digits or letters linear. They change no
# match: an address can only begin where its run does, or where the match before it ended.
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write to"),
    Kind("ip", "0", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|address|server|host|login",
         lambda v: F.regexp_like(v, F.lit(r"^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(\.0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"))),
    Kind("card", "0", r"[0-9](?:[\x20-]?[0-9])++", 0.8, "card|visa|credit|debit|payment", _luhn),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax", lambda v: F.length(_digits(v)).between(9, 15)),
    Kind("iban", "0", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])", 0.7, "iban|account|bank|konto|compte", _mod_97, False),
    Kind("ssn", "0", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", 0.3, r"\bssn\b|social security|tax", certain=False),
    Kind("key", "0", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{24,}+", 0.3, "token|secret|passw|api.?key|credential", certain=False),
)


def _running_sums(values: Column) -> Column:
    """For each element the sum of those before it. Works in runs, as appending to one long
    array copies it each time."""
    start = F.struct(F.array().cast("array<int>").alias("sums"), F.lit(0).alias("total"))

    def extend(state: Column, run: Column) -> Column:
        inner = F.aggregate(run, F.struct(F.array().cast("array<int>").alias("sums"), state["total"].alias("total")),
                            lambda s, v: F.struct(F.concat(s["sums"], F.array(s["total"])).alias("sums"), (s["total"] + v).alias("total")))
        return F.struct(F.concat(state["sums"], inner["sums"]).alias("sums"), (state["total"] + F.aggregate(run, F.lit(0), lambda a, b: a + b)).alias("total"))

    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _RUN).cast("int")), lambda k: F.slice(values, k * _RUN + 1, F.lit(_RUN)))
    return F.aggregate(runs, start, extend)["sums"]


def _spans(kind: Kind, order: int, found: Column, between: Column) -> Column:
    """Spans of one kind from its matches and the text between them."""
    before = F.slice(between, F.lit(1), F.size(found))
    steps = F.zip_with(before, found, lambda b, m: F.length(b) + F.length(m))
    rows = F.arrays_zip(found.alias("value"), _running_sums(steps).alias("base"), before.alias("before"), F.slice(between, F.lit(2), F.size(found)).alias("after"))

    def span(r: Column) -> Column:
        near = F.lower(F.concat_ws(" ", F.substring(r["before"], -CONTEXT_CHARS, CONTEXT_CHARS), F.substring(r["after"], 1, CONTEXT_CHARS)))
        begin = r["base"] + F.length(r["before"])
        return F.struct(begin.alias("start"), F.lit(order).alias("rank"), (begin + F.length(r["value"])).alias("end"), F.lit(kind.name).alias("kind"),
                        r["value"].alias("value"), F.least(F.lit(1.0), kind.prior + F.when(F.regexp_like(near, F.lit(kind.context)), 0.3).otherwise(0.0)).alias("score"))

    spans = F.filter(F.transform(F.filter(rows, lambda r: kind.valid(r["value"])), span), lambda s: F.lit(kind.certain) | (s["score"] >= LEAST_SCORE))
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string,score:double>>"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `spans` to docs(text, ...): an array of (start, rank, end, kind, value, score) by start and rank.

    rank is the kind's place in KINDS. Spans of different kinds may overlap. Null and empty texts
    have no spans. Other columns stay as they are; a column named spans is replaced.
    """
    text, names = F.coalesce("text", F.lit("")), [c for c in docs.columns if c != "spans"]
    signs = {k.sign: F.regexp_like(text, F.lit("[0-9]")) if k.sign == "0" else F.contains(text, F.lit(k.sign)) for k in KINDS}
    found = [F.when(F.col(f"__has_{k.sign}"), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0))).otherwise(F.array().cast("array<string>")).alias(f"__{k.name}")
             for k in KINDS]
    between = [F.when(F.size(f"__{k.name}") > 0, F.split(text, k.pattern, -1)).alias(f"__{k.name}_between") for k in KINDS]
    signed = docs.select(*names, *(has.alias(f"__has_{sign}") for sign, has in signs.items()))
    matches = signed.select(*names, *found).select("*", *between)
    spans = F.concat(*(_spans(k, i, F.col(f"__{k.name}"), F.col(f"__{k.name}_between")) for i, k in enumerate(KINDS)))
    return matches.select(*names, F.array_sort(spans).alias("spans"))


@keeps_columns("text")
def redact(docs: DataFrame) -> DataFrame:
    """Replace every span of personal data in docs.text by its kind, such as <EMAIL>.

    Overlapping spans become one mark. Null texts stay null, and columns stay as they are.
    """
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))

    def cut(state: Column, s: Column) -> Column:
        fresh = F.array(F.substr("text", state["at"] + 1, s["start"] - state["at"]), F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")))
        return F.struct(F.when(s["start"] >= state["at"], F.concat(state["parts"], fresh)).otherwise(state["parts"]).alias("parts"),
                        F.greatest(state["at"], s["end"]).alias("at"))

    clean = F.aggregate("spans", start, cut, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr("text", s["at"] + 1)))
    marked = find_personal_data(docs)
    return marked.select(*(F.when(F.size("spans") > 0, clean).otherwise(F.col("text")).alias(c) if c == "text" else F.col(c) for c in docs.columns))


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(docs: DataFrame, base: int = 4) -> DataFrame:
    """Per row of docs: doc_id, how many spans of each of the first `base` kinds, the hash of
    those spans, all spans as text, and the highest score."""
    first = F.filter("spans", lambda s: s["rank"] < base)
    counts = [count_kind(F.col("spans"), k.name).alias(f"n_{k.name}") for k in KINDS[:base]]
    return find_personal_data(docs.select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(describe(first), 256).alias("base_sha256"), describe(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("top_score"))
