"""Detect and redact personal data (PII) with built-in Spark expressions, without a shuffle.

A recognizer's regex finds candidate spans and its validator, such as a checksum, rejects invalid ones.
Context words then raise or lower the score, and a span is reported if its score meets a threshold.
The patterns are possessive and anchored to the start of a run, so they match in linear time without recursion.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.documents import select_id_and_text
from ordermart.operators.reshape import with_optimizer_barrier

CONTEXT_CHARS_BEFORE, CONTEXT_CHARS_AFTER = 40, 20
SUPPORT_BONUS, DOUBT_PENALTY = 0.35, 0.2


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of personal data.

    `support` and `doubt` are case-insensitive regex alternations of context words that raise and lower the score.
    """

    kind: str
    pattern: str
    score: float
    support: str
    doubt: str = "example|sample|dummy"
    validator: Callable[[Column], Column] | None = None


def passes_luhn(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)

    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN's length and ISO 13616 checksum.

    With the first four characters moved to the end and A-Z mapped to 10-35, the value mod 97 must equal 1.
    """
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")

    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|0000$")


def _mixes_letters_and_digits(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono"
)
_IDENTIFIER_CONTEXT_WORDS = "order|invoice|serial|tracking|isbn|sku"

# High-confidence patterns: at the default threshold, context words cannot suppress these matches.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        support="e-?mail|mailto|contact|courriel|correo",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.75,
        support="ip|host|client|server|address",
        doubt="version|release|section",
        validator=_has_valid_octets,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        score=0.75,
        support="card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
        doubt=_IDENTIFIER_CONTEXT_WORDS,
        validator=passes_luhn,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.75,
        support=_PHONE_CONTEXT_WORDS,
        validator=_has_phone_length,
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        score=0.8,
        support="iban|account|bank|konto|compte|cuenta",
        validator=passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.55,
        support="ssn|social security|taxpayer",
        doubt=_IDENTIFIER_CONTEXT_WORDS,
        validator=_is_valid_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        score=0.3,
        support=_PHONE_CONTEXT_WORDS,
        doubt=_IDENTIFIER_CONTEXT_WORDS,
    ),
    # Match the documented prefixes of widely used access keys.
    Recognizer(
        "access_key",
        r"\b(?:AKIA[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{36})\b",
        score=0.8,
        support="key|token|secret|credentials?",
    ),
    Recognizer(
        "secret",
        r"(?<=[\s\"'=:])[A-Za-z0-9+/]{24,}+={0,2}",
        score=0.25,
        support="key|token|secret|password|bearer|credentials?",
        doubt="commit|checksum|digest|hash",
        validator=_mixes_letters_and_digits,
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `spans` and `redacted_text` for every row, regardless of id. Null text is treated as empty.

    A span is `(kind, start, end, score)`, with zero-based code point offsets and an exclusive end. Each
    recognizer's matches are leftmost and non-overlapping, and one that fails validation is not retried as a
    shorter match. Spans are sorted by start and then by recognizer. Spans of different kinds may overlap; the
    redacted text has one `[KIND]` placeholder for each span that extends past all preceding spans.
    """
    matches = {
        f"matches_{index}": F.regexp_extract_all("text", F.lit(recognizer.pattern), 0)
        for index, recognizer in enumerate(recognizers)
    }
    candidates = (
        _score_spans(F.col("text"), F.col(f"matches_{index}"), recognizer, index)
        for index, recognizer in enumerate(recognizers)
    )
    accepted_spans = F.sort_array(
        F.filter(F.concat(*candidates), lambda span: span.score >= min_score)
    )
    fields = ("kind", "start", "end", "score")
    spans = F.transform(
        accepted_spans,
        lambda span: F.struct(*(span[field].alias(field) for field in fields)),
    )
    matches_df = select_id_and_text(documents).select(
        "*", with_optimizer_barrier(matches)
    )
    spans_df = matches_df.select(
        "doc_id", "text", with_optimizer_barrier({"spans": spans})
    )
    return spans_df.select(
        "doc_id",
        "spans",
        _redact_spans(F.col("text"), F.col("spans")).alias("redacted_text"),
    )


def _score_spans(
    text: Column, matches: Column, recognizer: Recognizer, recognizer_index: int
) -> Column:
    """Convert matches to scored spans. Invalid matches get a null score.

    End offsets are the cumulative sum of the gap and match lengths.
    """

    def build_spans(gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            is_valid = (
                recognizer.validator(matches[index])
                if recognizer.validator
                else F.lit(True)
            )
            return F.struct(
                (end - F.length(matches[index])).alias("start"),
                F.lit(recognizer_index).alias("order"),
                F.lit(recognizer.kind).alias("kind"),
                end.alias("end"),
                F.when(
                    is_valid,
                    _score_in_context(recognizer, gaps[index], gaps[index + 1]),
                ).alias("score"),
            )

        lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(
            _prefix_scan(lengths, lambda left, right: left + right), build_span
        )

    return F.when(
        F.size(matches) > 0, _bind_once(F.split(text, recognizer.pattern), build_spans)
    ).otherwise(F.array())


def _score_in_context(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = F.concat_ws(
        " ",
        F.right(before, F.lit(CONTEXT_CHARS_BEFORE)),
        F.left(after, F.lit(CONTEXT_CHARS_AFTER)),
    )

    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    score = (
        recognizer.score
        + SUPPORT_BONUS * contains_any(recognizer.support)
        - DOUBT_PENALTY * contains_any(recognizer.doubt)
    )
    return F.round(F.least(score, F.lit(1.0)), 6)


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(precomputed: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.concat_ws(
                "",
                F.slice(
                    precomputed.characters, start + 1, F.greatest(end - start, F.lit(0))
                ),
            )

        def redact_span(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(precomputed.reach, index - 1), F.lit(0))
            placeholder = F.format_string("[%s]", F.upper(span.kind))
            return F.when(
                span.end > previous_end,
                F.concat(slice_text(previous_end, span.start), placeholder),
            )

        suffix = slice_text(
            F.element_at(precomputed.reach, -1), F.size(precomputed.characters)
        )
        return F.concat_ws("", F.transform(spans, redact_span), suffix)

    precomputed = F.struct(
        F.split(text, "").alias("characters"),
        _prefix_scan(spans["end"], F.greatest).alias("reach"),
    )
    return F.when(
        F.size(spans) > 0, _bind_once(precomputed, build_redacted_text)
    ).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-empty array in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.zeroifnull(F.get(acc, index - stride))
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, scan_step
    )


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, to avoid recomputing it inside a loop."""
    return F.transform(F.array(value), body)[0]
