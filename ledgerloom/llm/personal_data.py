"""Finding and masking personal data in texts, with built-in expressions only.

A regular expression for each kind proposes spans. Validators confirm them: the Luhn sum
for card numbers, the mod-97 sum for bank accounts, digit counts and value ranges for the
rest. Words such as "card" or "token" shortly before a span raise its score. Kinds that a
validator or a strict pattern settles are always reported; a long hexadecimal string is
only reported as a secret when the words before it say so.

Patterns take each run of characters as a whole and never step back into it, so long
texts without spaces cost no more than others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
REPORTED_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    hint: str | None = None  # a text without this character has no match


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _always(match: Column) -> Column:
    return F.lit(True)


def _ip_parts(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)


def _luhn(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _phone_digits(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _mod_97(match: Column) -> Column:
    """Country code and check digits go last, letters count from A = 10; the number leaves 1 by 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
    rest = F.aggregate(
        moved,
        F.lit(0),
        lambda sum_, c: F.when(c == "", sum_)
        .when(c <= "9", (sum_ * 10 + F.ascii(c) - 48) % 97)
        .otherwise((sum_ * 100 + F.ascii(c) - 55) % 97),
    )
    return F.length(plain).between(15, 34) & (rest == 1)


# A match starts where a run of its characters starts, or where the match before it ended.
_LOCAL = "[A-Za-z0-9._%+-]"
_RUN = r"(?:\G|(?<!{0})){0}++"

KINDS = (
    Kind("email", _RUN.format(_LOCAL) + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _always, 0.9, r"mail|contact|write", "@"),
    Kind("ip", _RUN.format("[0-9]") + r"(?:\.[0-9]++){3}", _ip_parts, 0.6, r"\bip\b|address|host|server|login", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", _luhn, 0.8, r"card|visa|credit|payment|konto|tarjeta|carte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone_digits, 0.6, r"phone|call|tel|mobile|fax|whatsapp", "+"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", _mod_97, 0.9, r"iban|account|konto|cuenta|compte"),
    Kind("secret", r"\b[0-9A-Fa-f]{32,128}\b", _always, 0.3, r"token|secret|passw|api.?key|credential|private"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in text order; positions count code points, the end is exclusive."""

    def place(matches: Column) -> Column:
        # Splitting at the same pattern gives the texts between the matches, whose lengths place them.
        around = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), matches.alias("match"))

        def step(done: Column, here: Column) -> Column:
            start = done["at"] + F.length(here["gap"])
            end = start + F.coalesce(F.length(here["match"]), F.lit(0))
            one = F.struct(here["match"].alias("match"), start.alias("start"), end.alias("end"))
            return F.struct(end.alias("at"), F.array_append(done["found"], one).alias("found"))

        nothing = F.array().cast("array<struct<match:string,start:int,end:int>>")
        placed = F.aggregate(around, F.struct(F.lit(0).alias("at"), nothing.alias("found")), step)["found"]
        confirmed = F.filter(placed, lambda s: s["match"].isNotNull() & kind.confirm(s["match"]))

        def scored(span: Column) -> Column:
            before = F.substr(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARS)))
            bonus = F.when(before.rlike(f"(?i){kind.context}"), F.lit(CONTEXT_BONUS)).otherwise(F.lit(0.0))
            return F.struct(
                F.lit(kind.name).alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
                F.least(F.lit(1.0), F.lit(kind.score) + bonus).alias("score"),
            )

        return F.filter(F.transform(confirmed, scored), lambda s: s["score"] >= REPORTED_SCORE)

    none = F.array().cast(SPAN)
    found = _let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda m: F.when(F.size(m) > 0, place(m)).otherwise(none))
    return found if kind.hint is None else F.when(F.contains(text, F.lit(kind.hint)), found).otherwise(none)


def personal_data(text: Column | str) -> Column:
    """All spans of personal data in a text column: array of kind, start, end and score.

    Ordered by kind as in KINDS, then by start. Positions count code points from 0, ends are
    exclusive. Spans of different kinds can overlap. NULL and empty texts have none.
    """
    column = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.concat(*[_spans_of(column, kind) for kind in KINDS])


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names the mask."""

    def step(done: Column, span: Column) -> Column:
        piece = F.concat(F.substr(text, done["at"] + 1, span["start"] - done["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        out = F.when(span["start"] >= done["at"], F.array_append(done["out"], piece)).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(in_order, start, step, lambda done: F.concat(F.array_join(done["out"], ""), F.substr(text, done["at"] + 1)))


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every span of personal data masked; other columns, NULLs and rows stay as they are."""
    column = F.col(text)
    masked = _let(personal_data(column), lambda spans: F.when(F.size(spans) > 0, _masked(column, spans)).otherwise(column))
    return documents.withColumn(text, masked)
