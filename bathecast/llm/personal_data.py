"""PII detection and redaction using native Spark expressions, with no shuffle or Python UDFs.

A regular expression finds candidate spans, a validator checks them, and context keywords raise or lower
their score. Offsets are zero-based code point positions with an exclusive end. The patterns are written to
avoid catastrophic backtracking and stack overflows on long runs of letters or digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from bathecast.llm.expressions import let, prefix_scan
from bathecast.llm.tables import alias_columns

MIN_SCORE = 0.5

_CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.3, 0.2


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. Its matches don't overlap, and those that fail ``confirm`` are dropped.

    Every match must contain a character from the regex character class ``clue``. ``support`` and ``doubt``
    are space-separated, lowercase context keywords that raise and lower the score, respectively.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] = lambda match: F.lit(True)
    clue: str = "0-9"
    support: str = ""
    doubt: str = ""


def passes_luhn(digits: Column) -> Column:
    """Validate a card's Luhn checksum: with every second digit from the right doubled, the digit sum must end in 0."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN checksum: with the first four characters moved to the end and A-Z as 10-35, mod 97 must be 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rearranged = F.regexp_replace(iban, "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rearranged, ""), F.lit(0), update_remainder) == 1


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return F.length(_digits(match)).between(12, 19) & passes_luhn(_digits(match))


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _is_ipv4(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(match: Column) -> Column:
    n_groups = F.regexp_count(match, F.lit("[^:]+"))
    n_double_colons = F.regexp_count(match, F.lit("(?=::)"))
    return ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & n_groups.between(3, 7)
    )


def _is_iban(match: Column) -> Column:
    return passes_mod_97(F.replace(match, F.lit(" ")))


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES.items()
)

# Context keywords in English, German, French and Spanish.
_CARD_KEYWORDS = (
    "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
)
_PHONE_KEYWORDS = "phone telephone tel call mobile fax telefon handy téléphone portable teléfono móvil"
_ACCOUNT_KEYWORDS = "iban account konto compte cuenta"
_IP_ADDRESS_KEYWORDS = "ip address host client server adresse dirección"
_REFERENCE_KEYWORDS = "order invoice serial isbn sku tracking bestellung rechnung commande facture pedido factura"

# These four base scores are high enough that a context penalty cannot push them below MIN_SCORE.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        clue="@",
        support="email mail contact kontakt courriel correo",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        _is_ipv4,
        support=_IP_ADDRESS_KEYWORDS,
        doubt="version release",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        _is_card,
        support=_CARD_KEYWORDS,
        doubt=_REFERENCE_KEYWORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.75,
        _is_phone,
        support=_PHONE_KEYWORDS,
        doubt=_REFERENCE_KEYWORDS,
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN_PATTERN})\b",
        0.9,
        _is_iban,
        support=_ACCOUNT_KEYWORDS,
    ),
    # Matching the standard card and phone formats also detects numbers adjacent to other digits.
    Recognizer(
        "pan",
        r"\b(?:[2-6][0-9]{14,15}|[2-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
        0.6,
        _is_card,
        support=_CARD_KEYWORDS,
        doubt=_REFERENCE_KEYWORDS,
    ),
    Recognizer(
        "tel",
        r"(?=[+(0-9])(?<![\w.-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        0.55,
        support=_PHONE_KEYWORDS,
        doubt=_REFERENCE_KEYWORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        _is_ssn,
        support="ssn social security",
        doubt=_REFERENCE_KEYWORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
        0.6,
        _is_ipv6,
        clue=":",
        support=_IP_ADDRESS_KEYWORDS,
    ),
)


def find_pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in the full text as an array of (``kind``, ``start``, ``end``, ``score``) structs.

    Spans are sorted by start offset, then by recognizer order. Spans of different kinds may overlap, but
    consecutive spans with the same range are deduplicated, keeping the first. Null or empty text yields an
    empty array. Rows are processed independently, so duplicate rows, extra columns and empty tables need
    no special handling.
    """
    text = F.col(text) if isinstance(text, str) else text
    proposals = F.array(
        *(_find_candidate_matches(text, recognizer) for recognizer in recognizers)
    )
    scored_spans = F.flatten(F.array_compact(F.transform(proposals, _score_spans)))
    sorted_spans = F.sort_array(
        F.filter(scored_spans, lambda span: span.score >= min_score)
    )

    def deduplicate(spans: Column) -> Column:
        def differs_from_previous(span: Column, i: Column) -> Column:
            return (
                (i == 0)
                | (span.start != spans[i - 1].start)
                | (span.end != spans[i - 1].end)
            )

        def select_output_fields(span: Column) -> Column:
            return F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
            )

        return F.transform(F.filter(spans, differs_from_previous), select_output_fields)

    prefilter_chars = "".join(
        dict.fromkeys(recognizer.clue for recognizer in recognizers)
    )
    return F.when(
        text.rlike(f"[{prefilter_chars}]"), let(sorted_spans, deduplicate)
    ).otherwise(F.array())


def redact(text: Column | str, spans: Column) -> Column:
    """Replace each span from ``find_pii_spans`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans merge into one placeholder, named after the first. Text that is null or has no spans
    is returned unchanged.
    """
    text = F.col(text) if isinstance(text, str) else text

    def replace_spans(pii_spans: Column, max_ends: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips one byte order mark, so prepend one to preserve any in the text itself.
            part = F.concat(
                F.unhex(F.lit("0000FEFF")),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(part, "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[i], span.start),
                F.lit("<"),
                F.upper(span.kind),
                F.lit(">"),
            )
            return F.when(span.start >= max_ends[i], segment)

        return F.concat_ws(
            "",
            F.transform(pii_spans, build_segment),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    def apply_redaction(pii_spans: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing doesn't need to scan the preceding text.
        utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
        result = let(
            prefix_scan(pii_spans.end, F.greatest),
            lambda ends: let(utf32, lambda data: replace_spans(pii_spans, ends, data)),
        )
        return F.when(F.size(pii_spans) > 0, result).otherwise(text)

    return let(spans, apply_redaction)


def _find_candidate_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's match lengths, validation results and surrounding text, or null if nothing matches."""

    def build_match_struct(matches: Column) -> Column:
        fields = alias_columns(
            kind=F.lit(recognizer.kind),
            score=F.lit(float(recognizer.score)),
            support=F.regexp_extract_all(F.lit(recognizer.support), F.lit(r"\S+"), 0),
            doubt=F.regexp_extract_all(F.lit(recognizer.doubt), F.lit(r"\S+"), 0),
            lengths=F.transform(matches, lambda match: F.length(match)),
            confirmed=F.transform(matches, lambda match: recognizer.confirm(match)),
            gaps=F.split(text, recognizer.pattern),
        )
        return F.when(F.size(matches) > 0, F.struct(*fields))

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_match_struct
    )


def _score_spans(proposals: Column, precedence: Column) -> Column:
    """Compute match offsets from a prefix sum of gap and match lengths, and score the validated matches."""
    gaps = proposals.gaps

    def score_match(i: Column) -> Column:
        def adjust_for_context(context_words: Column) -> Column:
            boost = (
                F.arrays_overlap(context_words, proposals.support).cast("int")
                * _SUPPORT
            )
            penalty = (
                F.arrays_overlap(context_words, proposals.doubt).cast("int") * _DOUBT
            )
            return F.round(
                F.greatest(
                    F.lit(0.0), F.least(F.lit(1.0), proposals.score + boost - penalty)
                ),
                6,
            )

        window_size = F.lit(_CONTEXT_CHARACTERS)
        context = F.lower(
            F.concat_ws(
                " ", F.right(gaps[i], window_size), F.left(gaps[i + 1], window_size)
            )
        )
        return F.when(
            proposals.confirmed[i], let(F.split(context, r"\P{L}+"), adjust_for_context)
        )

    def build_spans(ends: Column) -> Column:
        def build_span(length: Column, i: Column) -> Column:
            sort_fields = alias_columns(
                start=ends[i + 1] - length, precedence=precedence, end=ends[i + 1]
            )
            return F.struct(
                *sort_fields, *alias_columns(kind=proposals.kind, score=score_match(i))
            )

        return F.transform(proposals.lengths, build_span)

    end_deltas = F.transform(
        proposals.lengths, lambda length, i: F.length(gaps[i]) + length
    )
    return F.when(proposals.isNotNull(), let(prefix_scan(end_deltas, add), build_spans))
