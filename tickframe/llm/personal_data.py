"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts their score.

Everything here is a built-in Spark expression. A pattern's matches and the
text between them give the position of each match, so no text is sent to
Python. Patterns use single character classes and possessive repeats only:
their time grows with the text's length, also on very long runs of digits.
Nothing looks up a place by counting characters from the start of the text, so
log files with hundreds of thousands of addresses take seconds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.inputs import corpus_table

#: Stands for a separator within a number or host name while matching; no pattern takes the "!" that replaces it in texts.
_JOINT = "\x01"

#: Kinds in the order in which their spans are listed. The first four are found wherever their checks pass.
KINDS = ("email", "ip", "card", "phone", "iban", "tel", "secret")
BASE_KINDS = KINDS[:4]

_LOCAL = rf"[A-Za-z0-9._%+{_JOINT}-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++{_JOINT}[A-Za-z0-9{_JOINT}-]++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": rf"[0-9][0-9{_JOINT}]{{12,}}",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9\x20]{11,40}(?![a-z0-9])",
    "tel": r"(?<![0-9+().-])\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
    "secret": r"(?i)(?<![a-z0-9])(?:pass(?:word|wd)?|pwd|secret|token|api[_-]?key|access[_-]?key)[\x22']?\x20{0,3}[=:]\x20{0,3}[\x22']?[a-z0-9+/_.~-]{12,}+",
}
#: Score of a span whose check passed, and what a context word within ``CONTEXT_CHARS`` before it adds.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.8, "iban": 0.9, "tel": 0.4, "secret": 0.8}
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|contact|write)\b",
    "ip": r"(?i)\b(?:ip|host|address|server)\b",
    "card": r"(?i)\b(?:card|visa|credit|payment)\b",
    "phone": r"(?i)\b(?:call|phone|tel|mobile|fax|contact)\b",
    "iban": r"(?i)\b(?:iban|account|bank|konto)\b",
    "tel": r"(?i)\b(?:call|phone|tel|mobile|fax|contact)\b",
    "secret": r"(?i)\b(?:login|user|auth|config)\b",
}
MIN_SCORE = 0.6
#: So many matches with the text before each fill ``CONTEXT_CHARS``: the shortest match has four characters.
_REACH = CONTEXT_CHARS // 4
#: Long texts are cut into pieces of so many characters before parts are taken out of them.
_PIECE = 1024


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod_97_is_1(match: Column) -> Column:
    """The check of an international account number: letters count from A = 10, the first four signs go last."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
    rest = F.aggregate(
        turned,
        F.lit(0),
        lambda rest, c: F.when(c == "", rest)
        .when(c >= "A", (rest * 100 + F.ascii(c) - 55) % 97)
        .otherwise((rest * 10 + F.ascii(c) - 48) % 97),
    )
    return F.length(plain).between(15, 34) & (rest == 1)


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CHECKS = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.regexp_like(m, F.lit(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")),
    "card": lambda m: F.length(_digits(m)).between(13, 19) & F.call_function("luhn_check", _digits(m)),
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
    "iban": _mod_97_is_1,
    "tel": lambda m: F.lit(True),
    # Keys are drawn at random and all but surely hold a digit; words that merely follow "password:" don't.
    "secret": lambda m: F.regexp_like(m, F.lit("[0-9]")),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _before(numbers: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, all earlier ones taken together by ``add``, beginning with 0.

    An array is copied for each element that it grows by. Results are therefore
    listed in blocks, about as many as there are numbers in each.
    """

    def listed(first: Column, block: Column) -> Column:
        every = F.aggregate(block, F.array(first), lambda done, x: F.concat(done, F.array(add(F.element_at(done, -1), x))))
        return F.slice(every, 1, F.size(block))

    def run(numbers: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(numbers))).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.size(numbers) - 1, size), lambda at: F.slice(numbers, at + 1, size))
        return _let(
            blocks,
            lambda blocks: F.flatten(
                F.zip_with(
                    listed(F.lit(0), F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), add))),
                    blocks,
                    listed,
                )
            ),
        )

    return _let(numbers, lambda n: F.when(F.size(n) > 0, run(n)).otherwise(F.expr("cast(array() as array<int>)")))


def _spans(kind: str, gaps: Column, found: Column) -> Column:
    """Checked and scored spans of one kind: what lies between matches and the matches give their positions."""
    last = lambda text: F.substring(text, -CONTEXT_CHARS, CONTEXT_CHARS)

    def score(x: Column, tails: Column) -> Column:
        earlier = F.slice(tails, F.greatest(x["nth"] - _REACH + 1, F.lit(1)), F.least(x["nth"], F.lit(_REACH)))
        context = last(F.concat(F.array_join(earlier, ""), x["gap"]))
        return F.lit(SCORES[kind]) + F.when(F.regexp_like(context, F.lit(CONTEXT[kind])), CONTEXT_BONUS).otherwise(0.0)

    def scored(pairs: Column) -> Column:
        at = _before(F.transform(pairs, lambda x: F.length(x["gap"]) + F.length(x["match"])), lambda a, b: a + b)
        placed = F.transform(
            F.zip_with(pairs, at, lambda x, at: F.struct(x["gap"], x["match"], (at + F.length(x["gap"])).alias("start"))),
            lambda x, nth: F.struct(nth.alias("nth"), last(x["gap"]).alias("gap"), x["match"], x["start"]),
        )
        return _let(
            F.transform(pairs, lambda x: last(F.concat(x["gap"], x["match"]))),
            lambda tails: F.transform(
                F.filter(placed, lambda x: CHECKS[kind](x["match"])),
                lambda x: F.struct(
                    F.lit(kind).alias("kind"),
                    x["start"].alias("start"),
                    (x["start"] + F.length(x["match"])).alias("end"),
                    score(x, tails).alias("score"),
                ),
            ),
        )

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match"))
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,score:double>>)")
    return F.when(F.size(found) > 0, F.filter(_let(pairs, scored), lambda x: x["score"] >= MIN_SCORE)).otherwise(none)


def _apart(spans: Column, base: Column) -> Column:
    """Those of the spans of one kind that share no character with any span of ``base``."""

    def run(events: Column) -> Column:
        # What starts before the end of a span touches it if it also reaches over the span's start.
        reached = _before(F.transform(events, lambda e: e["reach"]), _larger)
        free = F.zip_with(events, reached, lambda e, r: F.when((e["base"] == 0) & (r <= e["span"]["start"]), e["span"]))
        return F.filter(free, lambda x: x.isNotNull())

    def event(at: Column, is_base: int, reach: Column, span: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(is_base).alias("base"), reach.alias("reach"), span.alias("span"))

    events = F.array_sort(
        F.concat(
            F.transform(base, lambda x: event(x["start"], 1, x["end"], x)),
            F.transform(spans, lambda x: event(x["end"], 0, F.lit(0), x)),
        )
    )
    return F.when((F.size(spans) > 0) & (F.size(base) > 0), _let(events, run)).otherwise(spans)


def with_personal_spans(docs: DataFrame) -> DataFrame:
    """Find personal data in the column ``text``.

    Returns ``doc`` (the whole input row), ``text`` (null is empty) and
    ``spans``: kind, start, end and score of each span, by kind and then by
    start. Positions count characters, from 0, the end is exclusive. Further
    kinds (``iban``, ``tel``, ``secret``) are left out where they touch one of the first
    four. Rows are neither dropped nor merged.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    clean = F.translate("text", _JOINT, "!")
    forms = {
        "email": F.when(
            F.contains(clean, F.lit("@")),
            F.regexp_replace(clean, r"\.(?<=[A-Za-z0-9-]\.)(?=[A-Za-z0-9-])", _JOINT),
        ).otherwise(""),
        "card": F.regexp_replace(clean, r"[\x20-](?<=[0-9].)(?=[0-9])", _JOINT),
    }
    rows = rows.select("*", *(form.alias(f"for_{kind}") for kind, form in forms.items()))
    source = {kind: F.col(f"for_{kind}") if kind in forms else F.col("text") for kind in KINDS}
    rows = rows.select(
        "doc", "text", *(F.regexp_extract_all(source[k], F.lit(PATTERNS[k]), F.lit(0)).alias(f"found_{k}") for k in KINDS),
        *(source[k].alias(f"in_{k}") for k in forms),
    )
    source |= {k: F.col(f"in_{k}") for k in forms}
    rows = rows.select(
        "doc", "text", *(f"found_{k}" for k in KINDS),
        *(
            F.when(F.size(f"found_{k}") > 0, F.split(source[k], PATTERNS[k], -1)).otherwise(F.array(F.lit(""))).alias(f"gaps_{k}")
            for k in KINDS
        ),
    )
    rows = rows.select(
        "doc", "text", *(_spans(k, F.col(f"gaps_{k}"), F.col(f"found_{k}")).alias(k) for k in KINDS)
    )
    base = F.concat(*BASE_KINDS)
    more = [_apart(F.col(k), F.col("base")) for k in KINDS[len(BASE_KINDS) :]]
    return rows.select("doc", "text", base.alias("base"), *KINDS[len(BASE_KINDS) :]).select(
        "doc", "text", F.concat("base", *more).alias("spans")
    )


def redact(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with each span of personal data in ``text`` replaced by its kind, as in ``<email>``.

    Spans that overlap are replaced together, under the kind of the first.
    Texts without personal data, null ones included, stay as they are.
    """

    def part(pieces: Column, at: Column, end: Column) -> Column:
        first, last = (F.floor(x / _PIECE).cast("int") for x in (at, end))
        return F.substr(F.array_join(F.slice(pieces, first + 1, last - first + 1), ""), at % _PIECE + 1, end - at)

    def hide(pieces: Column, spans: Column) -> Column:
        done = _before(F.transform(spans, lambda x: x["end"]), _larger)
        runs = F.filter(
            F.zip_with(spans, done, lambda x, done: F.struct(x["start"], x["kind"], done.alias("done"))),
            lambda x: x["start"] >= x["done"],
        )
        shown = F.transform(runs, lambda x: F.concat(part(pieces, x["done"], x["start"]), F.lit("<"), x["kind"], F.lit(">")))
        rest = part(pieces, F.array_max(F.transform(spans, lambda x: x["end"])), F.length("text"))
        return F.concat(F.array_join(shown, ""), rest)

    hidden = _let(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0)),
        lambda pieces: _let(
            F.array_sort(F.transform("spans", lambda x: F.struct(x["start"], x["end"], x["kind"]))),
            lambda spans: hide(pieces, spans),
        ),
    )
    text = F.when(F.size("spans") > 0, hidden).otherwise(F.col("doc.text"))
    return with_personal_spans(docs).select(
        *(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns)
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = with_personal_spans(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def listed(kinds: tuple[str, ...]) -> Column:
        spans = F.filter("spans", lambda x: x["kind"].isin(*kinds))
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("doc.doc_id").cast("long").alias("doc_id"),
        *(count(kind) for kind in BASE_KINDS),
        F.sha2(listed(BASE_KINDS), 256).alias("base_sha256"),
        listed(KINDS).alias("spans"),
    )
